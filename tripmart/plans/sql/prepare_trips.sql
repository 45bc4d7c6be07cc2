SELECT
    trip_id,
    vendor_name AS vendorid,
    rate_code_desc AS ratecodeid,
    payment_type_desc AS payment_type,
    coalesce(store_and_fwd_flag, 'N') AS store_and_fwd_flag,
    COLUMNS('^tpep_|passenger|distance|amount|extra|tax|surcharge|fee|^pu_|^do_')
FROM decoded
WHERE passenger_count IS NOT NULL
