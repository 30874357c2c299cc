WITH labelled AS (
    SELECT quantity, order_total, category, region, product_name AS product,
        strftime(purchase_date, '%Y-%m') AS month, gender
    FROM (${star_join}))
SELECT section, label, count(*) AS order_count, sum(quantity)::BIGINT AS units,
    sum(order_total)::DECIMAL(20, 2) AS total
FROM labelled UNPIVOT (label FOR section IN (category, region, product, month, gender))
GROUP BY ALL
UNION ALL
SELECT unnest(['present_after_load', 'missing_after_drop']), table_name, NULL, NULL, NULL
FROM (${star_tables})
