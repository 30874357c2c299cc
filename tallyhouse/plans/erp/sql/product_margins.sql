WITH moves AS (${stock_movements}),
costed AS (
    SELECT *, (SELECT arg_max(p.unit_price, (p.order_date, p.line_no)) FROM moves p
               WHERE p.feed = 'purchases' AND p.product_id = s.product_id
                   AND p.order_date <= s.order_date) AS unit_cost
    FROM moves s WHERE feed = 'sales')
SELECT product_id, date_trunc('month', order_date)::DATE AS month_start, count(*) AS line_count,
    sum(amount)::DECIMAL(30, 2) AS revenue, count(*) - count(unit_cost) AS uncosted_lines,
    sum(amount - round(quantity::DECIMAL(20, 2) * unit_cost, 2))::DECIMAL(30, 2) AS margin
FROM costed
GROUP BY ALL
