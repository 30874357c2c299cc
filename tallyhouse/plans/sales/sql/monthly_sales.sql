SELECT month_start, strftime(month_start, '%B %Y') AS label, count(*) AS order_count,
    sum(order_total)::DECIMAL(20, 2) AS total,
    row_number() OVER (ORDER BY sum(order_total) DESC, month_start) = 1 AS is_best,
    row_number() OVER (ORDER BY sum(order_total), month_start) = 1 AS is_worst
FROM (${dated_orders})
GROUP BY month_start
