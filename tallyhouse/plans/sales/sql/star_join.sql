SELECT order_id, quantity, order_total,
    first_value(customer_gender) OVER customer AS gender,
    first_value(customer_age) OVER customer AS age,
    product_name, product_category AS category, product_price AS unit_price,
    purchase_date, month(purchase_date)::INT AS month, year(purchase_date)::INT AS year,
    payment_method, shipping_region AS region
FROM (${accepted_orders})
WINDOW customer AS (PARTITION BY customer_id ORDER BY line_no)
