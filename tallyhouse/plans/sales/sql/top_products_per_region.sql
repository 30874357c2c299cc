SELECT region, month_start,
    (row_number() OVER (PARTITION BY region, month_start ORDER BY units DESC, product_name))::INT
        AS place,
    product_name, units, total
FROM (
    SELECT shipping_region AS region, month_start, product_name, sum(quantity)::BIGINT AS units,
        sum(order_total)::DECIMAL(20, 2) AS total
    FROM (${dated_orders}) GROUP BY ALL)
QUALIFY place <= 10
