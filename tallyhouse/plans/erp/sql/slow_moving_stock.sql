SELECT product_id, sum(bought - sold)::DECIMAL(20, 2) AS on_hand,
    sum(if(order_date > DATE '2024-12-31' - 90, sold, 0))::DECIMAL(20, 2) AS recent_units,
    max(order_date) FILTER (feed = 'sales') AS last_sale_date,
    CASE WHEN recent_units > 0 THEN on_hand::DOUBLE * 90 / recent_units END AS days_of_cover
FROM (${stock_movements})
WHERE order_date <= '2024-12-31'
GROUP BY product_id
HAVING on_hand > 0
