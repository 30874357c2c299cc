WITH opened AS (
    SELECT order_id, (SELECT coalesce(max(receipt_id), 0) FROM erp_receipts)
            + row_number() OVER (ORDER BY order_id) AS receipt_id,
        count(*) AS line_count, sum(quantity)::DECIMAL(20, 2) AS units
    FROM erp_purchase_orders JOIN erp_order_lines USING (order_id)
    WHERE state = 'draft' AND product_id IS NOT NULL
    GROUP BY order_id)
SELECT order_id, if(o.state = 'draft', 'purchase', o.state) AS state,
    coalesce(o.state = 'draft', false) AS confirmed, receipt_id, line_count, units
FROM erp_purchase_orders o LEFT JOIN opened USING (order_id)
