SELECT table_name, column_name, checked_rows, checked_rows - filled_rows AS null_rows
FROM (
    FROM (
        SELECT
            'fact_trip' AS table_name,
            count(*) AS checked_rows,
            count(COLUMNS(
                'distance|amount|extra|tax|_fee|minutes|^(improvement|congestion|total)_surcharge'
            ))
        FROM stage_processed_trips
    ) UNPIVOT (filled_rows FOR column_name IN (* EXCLUDE (table_name, checked_rows)))
    UNION ALL
    FROM (
        SELECT
            'fact_daily_zone_vendor' AS table_name,
            count(*) AS checked_rows,
            count(COLUMNS('^total_|trips'))
        FROM daily_editions
        WHERE edition = 'processed'
    ) UNPIVOT (filled_rows FOR column_name IN (* EXCLUDE (table_name, checked_rows)))
)
