SELECT product_category AS category, shipping_region AS region, month_start,
    count(*) AS order_count, count(DISTINCT customer_id) AS customer_count,
    sum(quantity)::BIGINT AS units, sum(order_total)::DECIMAL(20, 2) AS total
FROM (${dated_orders})
GROUP BY CUBE (product_category, shipping_region, month_start)
HAVING count(*) > 0
