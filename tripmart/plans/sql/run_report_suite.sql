SELECT report, row_count, coalesce(total, 0)::DECIMAL(24, 2) AS control_total
FROM (
    SELECT 'daily_revenue_rollup', count(*), sum(revenue) FROM daily_revenue_rollup
    UNION ALL SELECT 'busiest_hours', count(*), sum(trips)::BIGINT FROM busiest_hours
    UNION ALL SELECT 'airport_weekend_nights', count(*), sum(trips)::BIGINT
        FROM airport_weekend_nights
    UNION ALL SELECT 'payment_mix', count(*), sum(trips_total)::BIGINT FROM payment_mix
    UNION ALL SELECT 'revenue_pareto', count(*), sum(revenue) FROM revenue_pareto
    UNION ALL SELECT 'top_day_zones', count(*), sum(revenue) FROM top_day_zones
    UNION ALL SELECT 'trip_drill_through', count(*), sum(total_amount) FROM trip_drill_through
    UNION ALL SELECT 'reconcile_facts', count(*), sum(compared_cells)::BIGINT FROM reconcile_facts
    UNION ALL SELECT 'half_month_change', count(*), sum(diff_rev) FROM half_month_change
) AS reports(report, row_count, total)
