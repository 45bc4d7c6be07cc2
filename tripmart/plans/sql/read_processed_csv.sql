WITH split AS (
    SELECT
        line_id,
        file_name,
        replace(line_text, chr(13), '') || ',' AS line,
        regexp_full_match(line, '(("([^"]|"")*"|[^",]*),)*') AS well_formed,
        list_transform(
            regexp_extract_all(IF(well_formed, line, ''), '("(?:[^"]|"")*"|[^",]*),', 1),
            lambda field: nullif(IF(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
        ) AS f
    FROM processed_lines
    WHERE line_no <> 1
)
SELECT
    line_id, file_name, well_formed,
    f[1] AS vendorid, f[2] AS tpep_pickup_datetime, f[3] AS tpep_dropoff_datetime,
    f[4] AS passenger_count, f[5] AS trip_distance, f[6] AS ratecodeid,
    f[7] AS store_and_fwd_flag, f[8] AS payment_type, f[9] AS fare_amount, f[10] AS extra,
    f[11] AS mta_tax, f[12] AS tip_amount, f[13] AS tolls_amount, f[14] AS improvement_surcharge,
    f[15] AS total_amount, f[16] AS congestion_surcharge, f[17] AS airport_fee,
    f[18] AS cbd_congestion_fee, f[19] AS pu_borough, f[20] AS pu_zone, f[21] AS pu_service_zone,
    f[22] AS do_borough, f[23] AS do_zone, f[24] AS do_service_zone
FROM split
