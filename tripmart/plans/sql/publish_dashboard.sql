WITH points(dataset, label, sort_key, series, amount) AS (
    SELECT
        'kpi_summary', 'all', 0::DECIMAL(26, 6),
        unnest(['trips', 'revenue', 'avg_value']),
        unnest([trips::DECIMAL(26, 6), revenue, avg_value])
    FROM kpi_summary
    UNION ALL SELECT 'revenue_by_day', full_date::VARCHAR, 0, 'revenue', revenue FROM revenue_by_day
    UNION ALL SELECT 'trips_by_hour', hour::VARCHAR, hour, 'trips', trips FROM busiest_hours
    UNION ALL SELECT 'avg_value_by_hour', hour::VARCHAR, hour, 'avg_total', avg_total
    FROM busiest_hours
    UNION ALL SELECT
        'payment_split', borough, 0, unnest(['cash_pct', 'card_pct']), unnest([cash_pct, card_pct])
    FROM payment_split
    WHERE requested = 'corvane'
    UNION ALL SELECT
        'revenue_concentration', zone_name, -revenue,
        unnest(['revenue', 'cum_share_pct']), unnest([revenue, cum_share_pct])
    FROM revenue_pareto
    UNION ALL SELECT
        'airport_value_pivot', hour::VARCHAR, hour,
        unnest(['saturday', 'sunday']), unnest([saturday, sunday])
    FROM airport_value_pivot
    UNION ALL SELECT 'borough_change', borough, place, 'pct_change_h2_vs_h1', pct_change_h2_vs_h1
    FROM borough_change
)
SELECT
    dataset,
    label,
    series,
    (dense_rank() OVER (PARTITION BY dataset ORDER BY sort_key, label) - 1)::INT AS place,
    amount::DECIMAL(26, 6) AS amount
FROM points
WHERE amount IS NOT NULL
