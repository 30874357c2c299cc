WITH sales AS (
    SELECT party_name AS customer_name, product_name, order_date, quantity, unit_price, line_no,
        NULL AS order_id
    FROM (${order_file_lines}) WHERE feed = 'sales' AND fault IS NULL
    UNION ALL
    SELECT c.name, p.name, order_date, quantity, unit_price, NULL, order_id
    FROM erp_sales_order_lines l JOIN erp_sales_orders o USING (order_id)
    LEFT JOIN erp_partners c USING (partner_id) LEFT JOIN erp_products p USING (product_id)
    WHERE l.product_id IS NOT NULL AND state IS DISTINCT FROM 'cancel')
SELECT customer_name, product_name, order_date, quantity, unit_price,
    count(line_no) AS file_lines, count(order_id) AS stored_lines,
    CASE WHEN stored_lines < file_lines THEN 'missing'
         WHEN file_lines = 0 THEN 'not_in_file' ELSE 'doubled' END AS verdict,
    min(line_no) AS first_line_no, max(order_id) AS last_order_id
FROM sales
GROUP BY customer_name, product_name, order_date, quantity, unit_price
HAVING file_lines <> stored_lines
