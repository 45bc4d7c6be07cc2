-- Trips of the older layout in the current types.
SELECT
    * REPLACE (
        TRY_CAST(vendorid AS INT) AS vendorid,
        TRY_CAST(trunc(passenger_count) AS BIGINT) AS passenger_count,
        TRY_CAST(trunc(ratecodeid) AS BIGINT) AS ratecodeid
    ),
    NULL::DOUBLE AS cbd_congestion_fee
FROM legacy_trips
