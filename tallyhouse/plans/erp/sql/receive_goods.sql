WITH validated AS (
    SELECT receipt_id, order_id
    FROM erp_receipts r JOIN (${confirmed_name_owners}) ON order_name = origin
    WHERE r.state = 'ready')
SELECT move_id, m.receipt_id, product_id,
    coalesce((SELECT sum(quantity) FROM erp_order_lines l
              WHERE l.order_id = v.order_id AND l.product_id = m.product_id),
        m.qty_done)::DECIMAL(20, 2) AS qty_done,
    if(v.order_id IS NULL, r.state, 'done') AS receipt_state,
    v.order_id IS NOT NULL AS validated
FROM erp_receipt_lines m
LEFT JOIN erp_receipts r ON r.receipt_id = m.receipt_id
LEFT JOIN validated v ON v.receipt_id = m.receipt_id
