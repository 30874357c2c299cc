WITH costs AS (
    SELECT product_id, arg_max(unit_price, line_no) AS cost
    FROM (${order_file_lines}) WHERE feed = 'purchases' AND unit_price > 0 GROUP BY product_id)
SELECT product_id, name, list_price, cost,
    round(cost * 1.2, 2)::DECIMAL(12, 2) AS price_floor,
    round(cost * 1.5, 2)::DECIMAL(12, 2) AS price_ceiling,
    CASE WHEN cost IS NULL THEN 'no_cost' WHEN list_price IS NULL THEN 'no_price'
         WHEN list_price < price_floor THEN 'below' WHEN list_price > price_ceiling THEN 'above'
         ELSE 'within' END AS verdict
FROM erp_products LEFT JOIN costs USING (product_id)
QUALIFY product_id = min(product_id) OVER (PARTITION BY name)
