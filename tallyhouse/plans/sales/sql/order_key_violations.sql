SELECT if(order_id IS NULL, 'null_key', 'repeated_key') AS violation, order_id,
    count(*) AS row_count, min(line_no) AS first_line_no, max(line_no) AS last_line_no
FROM (${distinct_sales_rows})
GROUP BY order_id
HAVING order_id IS NULL OR count(*) > 1
