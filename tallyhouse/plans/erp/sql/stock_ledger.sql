SELECT product_id, order_date, sum(bought)::DECIMAL(20, 2) AS units_in,
    sum(sold)::DECIMAL(20, 2) AS units_out,
    (sum(sum(bought - sold)) OVER (PARTITION BY product_id ORDER BY order_date))::DECIMAL(20, 2)
        AS balance
FROM (${stock_movements})
GROUP BY product_id, order_date
