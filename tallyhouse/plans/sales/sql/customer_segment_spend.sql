SELECT *, total::DOUBLE / order_count AS mean_order,
    total::DOUBLE / nullif(sum(total) OVER (PARTITION BY gender, age_band), 0) AS share
FROM (
    SELECT gender, (floor(age / 10) * 10)::BIGINT AS age_band, product_category AS category,
        count(DISTINCT customer_id) AS customer_count, count(*) AS order_count,
        sum(order_total)::DECIMAL(20, 2) AS total
    FROM (${analysed_orders}) GROUP BY ALL)
