SELECT
    key AS passenger_group_key,
    code AS passenger_group_code,
    description AS passenger_group_desc,
    fewest::TINYINT AS min_passengers,
    most::TINYINT AS max_passengers,
    (SELECT count(*) FROM staged WHERE staged.passenger_group_code = code) AS trips
FROM (
    VALUES
        (1, 'P1', 'Solo', 1, 1),
        (2, 'P2', 'Couple', 2, 2),
        (3, 'P3_4', 'Small group (3-4)', 3, 4),
        (4, 'P5plus', 'Large group (5+)', 5, NULL),
        (5, 'UNK', 'Unknown', 0, NULL)
) AS bands(key, code, description, fewest, most)
