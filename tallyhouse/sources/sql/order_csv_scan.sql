WITH typed AS (
    SELECT *,
        if(regexp_full_match(fields[3], ' *-?\d{1,8}([.]\d\d?)? *'), fields[3], NULL) AS quantity,
        if(regexp_full_match(fields[4], ' *-?\d{1,8}([.]\d\d?)? *'), fields[4], NULL) AS price,
        CASE WHEN regexp_full_match(fields[6], '\d{4}-\d\d-\d\d') AND fields[6] >= '0001'
            THEN try_cast(fields[6] AS DATE) END AS order_date
    FROM (${inbox_records}) WHERE feed IN ('purchases', 'sales'))
SELECT line_no, feed,
    CASE WHEN fields IS NULL THEN 'malformed'
         WHEN quantity IS NULL OR price IS NULL THEN 'bad_number'
         WHEN order_date IS NULL THEN 'bad_date' ELSE 'ok' END AS status,
    fields[1] AS party_name, fields[2] AS product_name, quantity::DECIMAL(10, 2) AS quantity,
    price::DECIMAL(10, 2) AS unit_price, order_date
FROM typed
