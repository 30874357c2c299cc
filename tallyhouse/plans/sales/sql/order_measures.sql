SELECT * FROM (
    SELECT line_no, COLUMNS(['age', 'unit_price', 'quantity', 'order_total'])::DOUBLE
    FROM (${analysed_orders}))
UNPIVOT (value FOR measure IN (age, unit_price, quantity, order_total))
