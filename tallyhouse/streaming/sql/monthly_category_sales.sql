SELECT month_start, product_category AS category, count(*) AS order_count,
    sum(order_total)::DECIMAL(20, 2) AS total,
    count(*) FILTER (received_on - purchase_date > 7) AS late_count,
    sum(if(received_on - purchase_date > 7, order_total, 0))::DECIMAL(20, 2) AS late_total
FROM (${dated_orders})
GROUP BY ALL
