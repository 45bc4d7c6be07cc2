SELECT
    requested,
    borough,
    trips_cash,
    trips_card,
    ((2000 * trips_cash + paid) // (2 * paid) * 0.1)::DECIMAL(4, 1) AS cash_pct,
    ((2000 * trips_card + paid) // (2 * paid) * 0.1)::DECIMAL(4, 1) AS card_pct
FROM (
    SELECT
        *,
        nullif(trips_cash + trips_card, 0) AS paid,
        unnest(['corvane', 'BRINMOOR', 'Nowhere']) AS requested
    FROM payment_mix
)
QUALIFY row_number() OVER (
    PARTITION BY requested ORDER BY borough ILIKE requested DESC, trips_total DESC, borough
) = 1
