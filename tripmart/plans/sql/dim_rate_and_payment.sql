SELECT
    dimension,
    row_number() OVER (PARTITION BY dimension ORDER BY description)::INT AS member_key,
    description
FROM (
    SELECT 'rate_code' AS dimension, rate_code_desc AS description FROM staged
    UNION
    SELECT 'payment_type', payment_type_desc FROM staged
)
