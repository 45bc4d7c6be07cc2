WITH routes AS (
    SELECT
        pulocationid,
        dolocationid,
        count(*) AS trips,
        sum(total_amount)::DECIMAL(20, 2) AS revenue,
        avg(seconds) AS avg_seconds
    FROM staged
    WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
    GROUP BY ALL
)
SELECT
    there.*,
    there.trips / sum(there.trips) OVER origin AS origin_share,
    row_number() OVER (origin ORDER BY there.trips DESC, there.dolocationid)::INT AS origin_rank,
    coalesce(back.trips, 0) AS return_trips
FROM routes AS there
LEFT JOIN routes AS back
    ON back.pulocationid = there.dolocationid AND back.dolocationid = there.pulocationid
WINDOW origin AS (PARTITION BY there.pulocationid)
