WITH fields AS (
    SELECT line_id, field_name, value_text
    FROM (SELECT * EXCLUDE (file_name, well_formed) FROM read_processed_csv WHERE well_formed)
    UNPIVOT INCLUDE NULLS (value_text FOR field_name IN (COLUMNS(* EXCLUDE (line_id))))
),
findings AS (
    SELECT
        *,
        CASE
            WHEN field_name LIKE 'tpep%' THEN IF(
                regexp_full_match(value_text, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                    AND value_text >= '0001'
                    AND try_strptime(value_text, '%Y-%m-%d %H:%M:%S') IS NOT NULL,
                NULL,
                'unreadable_time'
            )
            WHEN value_text IS NULL OR field_name = 'store_and_fwd_flag' THEN NULL
            WHEN regexp_matches(field_name, 'id$|type|^pu_|^do_') THEN IF(
                length(trim(value_text, ' ')) > CASE
                    WHEN field_name = 'vendorid' THEN 100
                    WHEN field_name IN ('ratecodeid', 'payment_type') THEN 50
                    WHEN field_name IN ('pu_zone', 'do_zone') THEN 120
                    ELSE 60
                END,
                'too_long',
                NULL
            )
            WHEN NOT regexp_full_match(value_text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                THEN 'not_a_number'
            WHEN abs(TRY_CAST(value_text AS DOUBLE)) < 1e6 THEN NULL
            WHEN CASE field_name
                WHEN 'passenger_count'
                    THEN TRY_CAST(trunc(TRY_CAST(value_text AS DECIMAL(38, 18))) AS BIGINT) IS NULL
                WHEN 'trip_distance'
                    THEN (abs(TRY_CAST(value_text AS DECIMAL(38, 18))) < 9999999.9995) IS NOT TRUE
                ELSE (abs(TRY_CAST(value_text AS DECIMAL(38, 18))) < 99999999.995) IS NOT TRUE
            END THEN 'too_large'
        END AS problem
    FROM fields
    UNION ALL
    SELECT
        line_id,
        'line',
        NULL,
        CASE
            WHEN NOT well_formed THEN 'malformed'
            WHEN NOT regexp_full_match(
                replace(line_text, chr(13), '') || ',', '(("([^"]|"")*"|[^",]*),){24}'
            ) THEN 'field_count'
            WHEN line_id IN (
                SELECT trip_id FROM text_editions
                WHERE edition = 'lines' AND pickup_dt >= dropoff_dt
            ) THEN 'time_order'
        END
    FROM read_processed_csv
    JOIN processed_lines USING (line_id)
)
SELECT
    line_id, field_name, file_name, line_no, problem, value_text,
    line_id IN (SELECT trip_id FROM staged_editions WHERE edition = 'lines') AS is_loaded
FROM findings
JOIN processed_lines USING (line_id)
WHERE problem IS NOT NULL
