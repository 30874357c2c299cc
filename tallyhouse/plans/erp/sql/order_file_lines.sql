-- The lines of both order feeds, typed, with their product and the first fault that they have.
WITH typed AS (
    SELECT feed, line_no, party_name, product_name, total_price,
        CASE WHEN regexp_full_match(quantity, ' *-?\d{1,8}([.]\d\d?)? *')
            THEN quantity::DECIMAL(10, 2) END AS quantity,
        CASE WHEN regexp_full_match(unit_price, ' *-?\d{1,8}([.]\d\d?)? *')
            THEN unit_price::DECIMAL(10, 2) END AS unit_price,
        CASE WHEN regexp_full_match(order_date, '\d{4}-\d\d-\d\d') AND order_date >= '0001'
            THEN try_cast(order_date AS DATE) END AS order_date,
        (SELECT min(product_id) FROM erp_products WHERE name = product_name) AS product_id
    FROM (
        SELECT 'purchases' AS feed, * RENAME (vendor_name AS party_name) FROM purchase_feed
        UNION ALL SELECT 'sales', * FROM sales_feed))
SELECT *, round(quantity::DECIMAL(20, 2) * unit_price, 2)::DECIMAL(20, 2) AS amount,
    CASE WHEN quantity IS NULL OR unit_price IS NULL THEN 'bad_number'
         WHEN party_name IS NULL THEN 'no_party'
         WHEN product_id IS NULL THEN 'unknown_product'
         WHEN order_date IS NULL THEN 'bad_date' END AS fault
FROM typed
