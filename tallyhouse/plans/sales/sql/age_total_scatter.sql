SELECT age, order_total, count(*) AS order_count FROM (${analysed_orders}) GROUP BY ALL
