-- Cleaned orders with the first gender and age of their customer.
SELECT *, product_price AS unit_price,
    first_value(customer_gender) OVER customer AS gender,
    first_value(customer_age) OVER customer AS age
FROM (${cleaned_sales_rows})
WINDOW customer AS (PARTITION BY customer_id ORDER BY line_no)
