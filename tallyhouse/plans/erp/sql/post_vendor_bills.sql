WITH prices AS (
    SELECT order_id, product_id, arg_min(unit_price, line_id) AS unit_price
    FROM erp_order_lines GROUP BY ALL)
SELECT (SELECT coalesce(max(bill_id), 0) FROM erp_vendor_bills)
        + row_number() OVER (ORDER BY order_id) AS bill_id,
    order_id, origin, partner_id, order_date AS invoice_date, order_date AS due_date,
    coalesce(sum(round(qty_done::DECIMAL(20, 2) * unit_price, 2)), 0)::DECIMAL(30, 2)
        AS amount_untaxed,
    'posted' AS state
FROM (${confirmed_name_owners}) o
JOIN erp_receipts r ON r.origin = order_name AND r.state = 'done'
LEFT JOIN erp_receipt_lines USING (receipt_id)
LEFT JOIN prices USING (order_id, product_id)
WHERE NOT EXISTS (SELECT 1 FROM erp_vendor_bills b WHERE b.origin = order_name)
GROUP BY order_id, origin, partner_id, order_date
