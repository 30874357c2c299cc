WITH sales AS (SELECT * FROM (${partnered_lines}) WHERE feed = 'sales')
SELECT line_no, coalesce(s.fault, 'created') AS status, s.partner_id, c.sequence AS order_id,
    c.product_id, c.product_name AS description, c.quantity, c.unit_price, c.order_date
FROM sales s LEFT JOIN (SELECT * FROM sales WHERE fault IS NULL) c USING (line_no)
