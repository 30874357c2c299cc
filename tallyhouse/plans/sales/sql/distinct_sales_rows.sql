-- The sales file without rows that were sent again.
SELECT * FROM shop_orders
QUALIFY line_no = min(line_no) OVER (
    PARTITION BY order_id, purchase_date, customer_id, customer_gender, customer_age, product_name,
        product_category, product_price, quantity, order_total, payment_method, shipping_region)
