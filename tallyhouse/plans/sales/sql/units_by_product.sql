SELECT product_name, sum(quantity)::BIGINT AS units
FROM (${cleaned_sales_rows})
GROUP BY product_name
