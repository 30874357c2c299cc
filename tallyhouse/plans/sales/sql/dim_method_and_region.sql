SELECT dimension, row_number() OVER (PARTITION BY dimension ORDER BY min(line_no)) AS member_id,
    member
FROM (${filled_sales_rows}) UNPIVOT (member FOR dimension IN (payment_method, shipping_region))
GROUP BY dimension, member
