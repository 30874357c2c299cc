WITH numbers AS (
    SELECT *, [if(regexp_full_match(f, '-?\d+'), f, NULL) FOR f IN fields] AS whole,
        [if(regexp_full_match(f, '-?\d{1,8}([.]\d\d?)?'), f, NULL) FOR f IN fields] AS money
    FROM (${inbox_records}) WHERE feed = 'shop'),
typed AS (
    SELECT line_no, fields, try_cast(whole[1] AS BIGINT) AS order_id, fields[2] AS purchase_date,
        try_cast(whole[3] AS BIGINT) AS customer_id, fields[4] AS customer_gender,
        try_cast(whole[5] AS INT) AS customer_age, fields[6] AS product_name,
        fields[7] AS product_category, money[8]::DECIMAL(10, 2) AS product_price,
        try_cast(whole[9] AS INT) AS quantity, money[10]::DECIMAL(10, 2) AS order_total,
        fields[11] AS payment_method, fields[12] AS shipping_region
    FROM numbers)
SELECT line_no,
    CASE WHEN fields IS NULL THEN 'malformed'
         WHEN list_count(list_select(fields, [1, 3, 5, 8, 9, 10])) > list_count(
             [order_id, customer_id, customer_age, product_price, quantity, order_total])
         THEN 'bad_value' ELSE 'ok' END AS status,
    * EXCLUDE (line_no, fields)
FROM typed
