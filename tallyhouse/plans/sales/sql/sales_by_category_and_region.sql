SELECT dimension, member, count(*) AS order_count, sum(order_total)::DECIMAL(20, 2) AS total,
    row_number() OVER (PARTITION BY dimension ORDER BY sum(order_total) DESC, member) = 1 AS is_top
FROM (
    SELECT order_total, product_category AS category, shipping_region AS region
    FROM (${cleaned_sales_rows}))
UNPIVOT (member FOR dimension IN (category, region))
GROUP BY dimension, member
