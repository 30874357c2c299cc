-- The confirmed orders that have the lowest id among the orders of their name.
SELECT * FROM erp_purchase_orders
QUALIFY order_id = min(order_id) OVER (PARTITION BY order_name) AND state = 'purchase'
