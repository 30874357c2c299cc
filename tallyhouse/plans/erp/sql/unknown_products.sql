SELECT feed, product_name, count(*) AS line_count, count(DISTINCT party_name) AS party_count,
    min(line_no) AS first_line_no
FROM (${order_file_lines})
WHERE product_id IS NULL
GROUP BY feed, product_name
