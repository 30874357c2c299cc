WITH latest AS (
    SELECT fields[1] AS given_name, fields,
        min(line_no) OVER (PARTITION BY fields[1]) AS first_line,
        (SELECT min(product_id) FROM erp_products WHERE name = fields[1]) AS known_id
    FROM (${inbox_records})
    WHERE feed = 'products' AND fields[1] IS NOT NULL
        AND coalesce(regexp_full_match(fields[3], '-?\d{1,8}([.]\d\d?)?'), true)
    QUALIFY line_no = max(line_no) OVER (PARTITION BY fields[1]))
SELECT *, 'kept' AS action FROM erp_products ANTI JOIN latest ON known_id = product_id
UNION ALL
SELECT coalesce(known_id, (SELECT coalesce(max(product_id), 0) FROM erp_products)
        + row_number() OVER (PARTITION BY known_id ORDER BY first_line)),
    given_name, fields[2], fields[3]::DECIMAL(10, 2), coalesce(fields[4] = '1', false), fields[5],
    if(known_id IS NULL, 'inserted', 'updated')
FROM latest
