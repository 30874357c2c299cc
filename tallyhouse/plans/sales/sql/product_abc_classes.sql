WITH products AS (
    SELECT product_name, sum(order_total)::DECIMAL(20, 2) AS total
    FROM (${cleaned_sales_rows}) GROUP BY product_name HAVING total > 0),
running AS (
    SELECT *, sum(total) OVER (ORDER BY total DESC, product_name) AS so_far,
        sum(total) OVER () AS whole
    FROM products)
SELECT product_name, total, so_far / whole AS cumulative_share,
    CASE WHEN so_far - total < 0.8 * whole THEN 'A'
         WHEN so_far - total < 0.95 * whole THEN 'B' ELSE 'C' END AS abc_class
FROM running
