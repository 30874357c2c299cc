SELECT (row_number() OVER (ORDER BY units DESC, product_name))::INT AS place, product_name, units
FROM (${units_by_product})
QUALIFY place <= 10
