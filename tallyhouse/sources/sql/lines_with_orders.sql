SELECT line_id, order_id, product_id, quantity, unit_price, partner_id, order_date
FROM erp_order_lines JOIN erp_purchase_orders USING (order_id)
