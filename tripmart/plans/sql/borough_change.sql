SELECT
    borough,
    pct_change_h2_vs_h1,
    (row_number() OVER (ORDER BY pct_change_h2_vs_h1 DESC, borough) - 1)::INT AS place
FROM half_month_change
WHERE borough IN ('Brinmoor', 'Corvane', 'Quellhaven') AND pct_change_h2_vs_h1 IS NOT NULL
ORDER BY place
