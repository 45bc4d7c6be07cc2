SELECT
    trip_id, vendor_name, rate_code_desc, payment_type_desc,
    coalesce(store_and_fwd_flag, 'N') AS store_and_fwd_flag
FROM decoded
