-- The minutes of a day.
SELECT
    n::INT AS time_key,
    (n // 60)::TINYINT AS hour,
    (n % 60)::TINYINT AS minute,
    printf('%02d:%02d', n // 60, n % 60) AS time_label,
    CASE
        WHEN n >= 21 * 60 THEN 'Night' WHEN n >= 17 * 60 THEN 'Evening'
        WHEN n >= 12 * 60 THEN 'Afternoon' WHEN n >= 5 * 60 THEN 'Morning' ELSE 'LateNight'
    END AS time_bucket
FROM range(1440) AS minutes(n)
