SELECT full_date, revenue FROM daily_revenue_rollup WHERE full_date IS NOT NULL ORDER BY full_date
