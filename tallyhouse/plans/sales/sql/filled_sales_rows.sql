-- Every row of the sales file, with gaps filled and the date read.
SELECT line_no, received_on,
    coalesce(order_id, 0) AS order_id,
    CASE WHEN year(day) BETWEEN 1678 AND 2261 THEN day END AS purchase_date,
    coalesce(customer_id, 0) AS customer_id,
    coalesce(customer_gender, '0') AS customer_gender,
    coalesce(customer_age, 0) AS customer_age,
    coalesce(product_name, '0') AS product_name,
    coalesce(product_category, '0') AS product_category,
    coalesce(product_price, 0)::DECIMAL(10, 2) AS product_price,
    coalesce(quantity, 0) AS quantity,
    coalesce(order_total, 0)::DECIMAL(10, 2) AS order_total,
    coalesce(payment_method, '0') AS payment_method,
    coalesce(shipping_region, '0') AS shipping_region
FROM (
    SELECT *, CASE
        WHEN regexp_full_match(purchase_date, '\d\d?/\d\d?/\d{4}')
            THEN try_strptime(purchase_date, '%d/%m/%Y')
        WHEN regexp_full_match(purchase_date, '\d\d?-\d\d?-\d{4}')
            THEN try_strptime(purchase_date, '%d-%m-%Y')
        WHEN regexp_full_match(purchase_date, '\d\d?/\d\d?/\d\d')
            THEN try_strptime(purchase_date[:-3] || '20' || purchase_date[-2:], '%d/%m/%Y')
        WHEN regexp_full_match(purchase_date, '\d{4}-\d\d-\d\d')
            THEN try_strptime(purchase_date, '%Y-%m-%d')
    END::DATE AS day
    FROM shop_orders)
