-- The location dimension, with the first and last monthly file of each member.
SELECT
    row_number() OVER (ORDER BY borough, zone_name, service_zone)::INT AS location_key,
    -- CRC-32 over the text's bits, taking each byte from its lowest.
    xor(list_reduce(
        flatten(list_transform(
            regexp_extract_all(bin(concat_ws('|', borough, zone_name, service_zone)), '.{8}'),
            lambda byte: string_split(reverse(byte), '')::BIGINT[]
        )),
        lambda crc, digit: xor(crc >> 1, xor(crc & 1, digit) * 3988292384),
        4294967295
    ), 4294967295) AS location_id,
    borough,
    zone_name,
    service_zone,
    bool_or(paid_airport) OR service_zone ILIKE 'airports' OR zone_name ILIKE '%airport%'
        AS is_airport,
    bool_or(paid_cbd) AS is_cbd,
    min(file_month) AS first_file_month,
    max(file_month) AS last_file_month
FROM trip_ends
GROUP BY borough, zone_name, service_zone
