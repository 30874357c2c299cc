WITH accepted AS (${accepted_orders})
SELECT table_name, count(DISTINCT member) AS row_count,
    if(table_name = 'fact_sales', coalesce(sum(quantity), 0), NULL)::BIGINT AS units,
    if(table_name = 'fact_sales', coalesce(sum(order_total), 0), NULL)::DECIMAL(20, 2) AS total
FROM (${star_tables}) LEFT JOIN (${star_members}) USING (table_name)
GROUP BY table_name
