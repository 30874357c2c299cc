SELECT line_no, 'purchase_date' AS column_name,
    if(raw.purchase_date IS NULL, 'missing_date', 'unreadable_date') AS violation,
    raw.purchase_date AS found
FROM shop_orders raw JOIN (${filled_sales_rows}) filled USING (line_no)
WHERE filled.purchase_date IS NULL
UNION ALL
SELECT line_no, column_name, 'too_long', found
FROM shop_orders UNPIVOT (found FOR column_name IN (
    customer_gender, product_name, product_category, payment_method, shipping_region))
WHERE length(found) >
    CASE column_name WHEN 'customer_gender' THEN 20 WHEN 'product_name' THEN 100 ELSE 50 END
