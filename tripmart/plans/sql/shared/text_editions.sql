-- Every source of trips with its times typed and its numbers as text, as staging gets them.
SELECT
    COLUMNS(lambda c: NOT regexp_matches(c, 'distance|amount|extra|tax|surcharge|fee')),
    COLUMNS('distance|amount|extra|tax|surcharge|fee')::VARCHAR
FROM decoded_editions
WHERE passenger_count IS NOT NULL
UNION ALL BY NAME
SELECT
    edition,
    record_id AS trip_id,
    IF(
        regexp_full_match(COLUMNS('tpep_(.*)_datetime'), '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            AND COLUMNS('tpep_(.*)_datetime') >= '0001',
        try_strptime(COLUMNS('tpep_(.*)_datetime'), '%Y-%m-%d %H:%M:%S'),
        NULL
    ) AS "\1_dt",
    CASE
        WHEN regexp_full_match(passenger_count, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN TRY_CAST(trunc(TRY_CAST(passenger_count AS DECIMAL(38, 18))) AS BIGINT)
        WHEN passenger_count <> '' THEN 0
    END AS passenger_count,
    vendorid AS vendor_name,
    ratecodeid AS rate_code_desc,
    payment_type AS payment_type_desc,
    COLUMNS('distance|amount|extra|tax|surcharge|fee|flag|^pu_|^do_')
FROM (
    SELECT record_id, replace(COLUMNS(* EXCLUDE (record_id)), chr(13), '')
    FROM (
        SELECT 'processed' AS edition, * FROM processed_trips
        UNION ALL
        SELECT 'lines', * EXCLUDE (file_name, well_formed) FROM read_processed_csv
    )
)
