WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY product_name) AS baskets
    FROM (
        SELECT DISTINCT customer_name, product_name FROM sales_feed
        WHERE customer_name IS NOT NULL AND product_name IN (SELECT name FROM erp_products)))
SELECT a.product_name AS product_a, b.product_name AS product_b, count(*) AS together,
    a.baskets AS baskets_a, b.baskets AS baskets_b,
    count(*) * (SELECT count(DISTINCT customer_name) FROM members) / (a.baskets * b.baskets) AS lift
FROM members a JOIN members b USING (customer_name)
WHERE a.product_name < b.product_name
GROUP BY a.product_name, b.product_name, a.baskets, b.baskets
HAVING count(*) >= 3
