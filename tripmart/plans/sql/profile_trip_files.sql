WITH fields AS (
    SELECT file_month, field_name, IF(isfinite(number), number + 0, NULL) AS number
    FROM (
        SELECT file_month, COLUMNS('id$|count|type|distance|amount|extra|tax|surcharge|fee')::DOUBLE
        FROM (SELECT * EXCLUDE (trip_id) FROM read_trip_history)
    ) UNPIVOT INCLUDE NULLS (number FOR field_name IN (* EXCLUDE (file_month)))
),
profiles AS (
    SELECT
        file_month,
        field_name,
        count(*) AS row_count,
        count(*) - count(number) AS missing_rows,
        count(DISTINCT number) AS distinct_values,
        min(number) AS min_value,
        max(number) AS max_value,
        lag(file_month) OVER (PARTITION BY field_name ORDER BY file_month) AS previous_month
    FROM fields
    GROUP BY file_month, field_name
),
gaps AS (
    SELECT
        file_month,
        field_name,
        count(*) FILTER (own) OVER up_to / nullif(count(*) FILTER (own) OVER pair, 0)
        - count(*) FILTER (NOT own) OVER up_to / nullif(count(*) FILTER (NOT own) OVER pair, 0)
            AS gap
    FROM (
        SELECT p.file_month, p.field_name, number, f.file_month = p.file_month AS own
        FROM profiles AS p
        JOIN fields AS f
            ON f.field_name = p.field_name AND f.file_month IN (p.file_month, p.previous_month)
        WHERE number IS NOT NULL
    )
    WINDOW pair AS (PARTITION BY file_month, field_name), up_to AS (pair ORDER BY number)
)
SELECT *
FROM profiles
LEFT JOIN (SELECT file_month, field_name, max(abs(gap)) AS drift FROM gaps GROUP BY ALL)
    USING (file_month, field_name)
