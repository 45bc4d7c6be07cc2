SELECT
    row_number() OVER (ORDER BY vendor_name)::INT AS vendor_key,
    max(CASE vendorid WHEN 2 THEN 1 WHEN 1 THEN 2 WHEN 7 THEN 3 END) AS vendor_code,
    vendor_name
FROM staged
GROUP BY vendor_name
