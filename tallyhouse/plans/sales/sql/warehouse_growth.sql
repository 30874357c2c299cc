WITH accepted AS (
    SELECT *,
        1 + (received_on >= '2024-07-01')::INT + (received_on >= '2024-12-01')::INT AS delivery
    FROM (${filled_sales_rows})
    WHERE purchase_date IS NOT NULL AND length(customer_gender) <= 20
        AND length(product_name) <= 100 AND length(product_category) <= 50
        AND length(payment_method) <= 50 AND length(shipping_region) <= 50
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY delivery, line_no) = 1),
members AS (
    SELECT table_name, member, own_key, min(delivery) AS delivery
    FROM (${star_members}) GROUP BY ALL)
SELECT load_no, t.table_name,
    count(*) FILTER (delivery = load_no) AS rows_added,
    count(delivery) AS rows_total,
    coalesce(max(own_key), nullif(count(delivery), 0)) AS highest_key
FROM (SELECT *, unnest([1, 2, 3]) AS load_no FROM (${star_tables})) t
LEFT JOIN members m ON m.table_name = t.table_name AND delivery <= load_no
GROUP BY ALL
