WITH faults AS (
    SELECT line_no, arg_min(column_name || ': ' || violation, list_position(['purchase_date',
        'customer_gender', 'product_name', 'product_category', 'payment_method', 'shipping_region'],
        column_name)) AS fault
    FROM (${domain_violations}) GROUP BY line_no)
SELECT * EXCLUDE (received_on, fault), coalesce(fault, 'order_id: repeated_key') AS reason
FROM (${distinct_sales_rows}) LEFT JOIN faults USING (line_no)
WHERE line_no NOT IN (SELECT line_no FROM (${accepted_orders}))
