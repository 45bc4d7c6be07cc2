WITH as_of AS (
    SELECT
        pickup_date,
        total_amount,
        coalesce(
            (
                SELECT arg_max([borough, zone_name, service_zone], (valid_from, change_id))
                FROM zone_changes
                WHERE locationid = pulocationid AND valid_from <= pickup_date
            ),
            [borough, zone_name, service_zone]
        ) AS found
    FROM staged
    LEFT JOIN taxi_zones ON locationid = pulocationid
),
cleaned AS (
    SELECT
        *,
        list_transform(
            CASE
                WHEN found[1] = 'Unknown' THEN [found[1], found[1], found[1]]
                WHEN found[2] = 'Outside of City' THEN [found[2], found[2], found[2]]
                ELSE found
            END,
            lambda label: trim(coalesce(nullif(replace(label, chr(13), ''), ''), 'Unknown'), ' ')
        ) AS labels
    FROM as_of
)
SELECT
    strftime(pickup_date, '%Y-%m') AS pickup_month,
    labels[1] AS borough,
    labels[2] AS zone_name,
    labels[3] AS service_zone,
    count(*) AS trips,
    sum(total_amount)::DECIMAL(20, 2) AS revenue
FROM cleaned
GROUP BY ALL
