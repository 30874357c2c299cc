SELECT *, (stated_total - computed_total)::DECIMAL(20, 2) AS difference
FROM (
    SELECT feed, line_no, amount AS computed_total,
        CASE WHEN regexp_full_match(total_price, ' *-?\d{1,16}([.]\d\d?)? *')
            THEN total_price::DECIMAL(20, 2) END AS stated_total
    FROM (${order_file_lines}))
WHERE computed_total IS NOT NULL AND stated_total IS DISTINCT FROM computed_total
