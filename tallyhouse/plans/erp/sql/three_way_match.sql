WITH entries (order_id, product_id, ordered, amount, received) AS (
    SELECT order_id, product_id, quantity, round(quantity::DECIMAL(20, 2) * unit_price, 2), 0
    FROM erp_order_lines
    UNION ALL
    SELECT order_id, product_id, 0, 0, coalesce(qty_done, 0)
    FROM erp_purchase_orders
    JOIN erp_receipts r ON origin = order_name AND r.state = 'done'
    JOIN erp_receipt_lines USING (receipt_id)),
per_product AS (
    SELECT order_id, sum(ordered) AS ordered, sum(amount) AS amount, sum(received) AS received
    FROM entries WHERE product_id IS NOT NULL GROUP BY order_id, product_id),
per_order AS (
    SELECT order_id,
        coalesce(sum(ordered), 0)::DECIMAL(20, 2) AS ordered_units,
        coalesce(sum(received), 0)::DECIMAL(20, 2) AS received_units,
        coalesce(sum(amount), 0)::DECIMAL(30, 2) AS ordered_amount,
        (SELECT coalesce(sum(amount_untaxed), 0) FROM erp_vendor_bills
         WHERE origin = order_name AND state = 'posted')::DECIMAL(30, 2) AS billed_amount,
        count(*) FILTER (ordered <> received) AS products_off
    FROM erp_purchase_orders LEFT JOIN per_product USING (order_id)
    WHERE state = 'purchase'
    GROUP BY order_id, order_name)
SELECT *, CASE WHEN products_off > 0 THEN 'quantity_differs'
               WHEN billed_amount <> ordered_amount THEN 'amount_differs'
               ELSE 'matched' END AS verdict
FROM per_order
