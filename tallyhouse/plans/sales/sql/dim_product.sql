SELECT row_number() OVER (ORDER BY min(line_no)) AS product_id,
    product_name, product_category AS category, product_price AS unit_price
FROM (${filled_sales_rows})
GROUP BY product_name, product_category, product_price
