WITH purchases AS (SELECT * FROM (${partnered_lines}) WHERE feed = 'purchases'),
billed AS (
    SELECT line_no, product_id,
        sequence + (SELECT coalesce(max(order_id), 0) FROM erp_purchase_orders) AS order_id,
        quantity, amount, order_date
    FROM purchases WHERE fault IS NULL)
SELECT line_no, coalesce(fault, 'billed') AS status, partner_id, b.product_id, order_id,
    printf('P%05d', order_id) AS order_name, b.quantity AS qty_done, b.amount AS amount_untaxed,
    b.order_date AS invoice_date, b.order_date AS due_date
FROM purchases LEFT JOIN billed b USING (line_no)
