-- The staging rules, applied to every source of trips.
WITH cleaned AS (
    SELECT
        edition, trip_id, file_month, received_at, pickup_dt, dropoff_dt, passenger_count,
        vendorid, ratecodeid, payment_type, pulocationid, dolocationid,
        date_diff('second', pickup_dt, dropoff_dt) AS seconds,
        upper(trim(replace(store_and_fwd_flag, chr(13), ''), ' ')) AS flag,
        trim(
            coalesce(nullif(replace(COLUMNS('_name|_desc|^pu_|^do_'), chr(13), ''), ''), 'Unknown'),
            ' '
        ),
        coalesce(nullif(regexp_extract(
            COLUMNS('distance|amount|extra|tax|surcharge|fee'),
            '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$',
            1
        ), ''), '0')
    FROM text_editions
    WHERE pickup_dt < dropoff_dt
),
unrounded AS (
    SELECT
        COLUMNS(lambda c: NOT regexp_matches(c, 'distance|amount|extra|tax|surcharge|fee')),
        -- A number too small for 18 places keeps its sign, which can still decide a tie.
        IF(
            abs(COLUMNS('distance|amount|extra|tax|surcharge|fee')::DOUBLE) < 1e-18,
            sign(COLUMNS('distance|amount|extra|tax|surcharge|fee')::DOUBLE)
                * 1e-18::DECIMAL(19, 18),
            TRY_CAST(COLUMNS('distance|amount|extra|tax|surcharge|fee') AS DECIMAL(32, 18))
        ),
        airport_fee::DOUBLE > 0 AS paid_airport,
        cbd_congestion_fee::DOUBLE > 0 AS paid_cbd,
        congestion_surcharge::DOUBLE > 0 AS paid_congestion
    FROM cleaned
)
SELECT
    COLUMNS(lambda c: NOT regexp_matches(c, 'distance|amount|extra|tax|surcharge|fee')),
    TRY_CAST(round(COLUMNS('amount|extra|tax|surcharge|fee'), 2) AS DECIMAL(10, 2)),
    TRY_CAST(round(trip_distance, 3) AS DECIMAL(10, 3)) AS trip_distance,
    pickup_dt::DATE AS pickup_date,
    strftime(pickup_dt, '%Y%m%d')::INT AS pickup_date_key,
    strftime(dropoff_dt, '%Y%m%d')::INT AS dropoff_date_key,
    (hour(pickup_dt) * 60 + minute(pickup_dt))::INT AS pickup_time_key,
    (hour(dropoff_dt) * 60 + minute(dropoff_dt))::INT AS dropoff_time_key,
    CASE
        WHEN passenger_count IN (1, 2) THEN 'P' || passenger_count
        WHEN passenger_count IN (3, 4) THEN 'P3_4'
        WHEN passenger_count > 4 THEN 'P5plus'
        ELSE 'UNK'
    END AS passenger_group_code,
    (flag IN ('Y', 'YES', 'TRUE', '1')) IS TRUE AS store_and_forward,
    paid_airport OR pu_service_zone ILIKE 'airports' OR pu_zone ILIKE '%airport%'
        AS is_airport_trip,
    paid_cbd AS is_cbd_trip,
    paid_congestion AS is_congestion_surcharge,
    TRY_CAST((seconds * 10 + 3) // 6 * 0.01 AS DECIMAL(10, 2)) AS trip_duration_minutes,
    TRY(CAST(
        (
            replace(trip_distance::VARCHAR, '.', '')::HUGEINT * 72
            + sign(trip_distance) * seconds::HUGEINT * 10_000_000_000_000
        ) // (seconds::HUGEINT * 20_000_000_000_000) * 0.001 AS DECIMAL(10, 3)
    )) AS average_speed_mph,
    TRY_CAST(round(
        extra + mta_tax + tolls_amount + improvement_surcharge + congestion_surcharge
        + airport_fee + cbd_congestion_fee, 2
    ) AS DECIMAL(10, 2)) AS total_surcharges,
    TRY_CAST(round(total_amount - tip_amount, 2) AS DECIMAL(10, 2)) AS net_amount_excl_tips
FROM unrounded
