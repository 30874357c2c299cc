SELECT * FROM (${filled_sales_rows})
WHERE line_no IN (SELECT line_no FROM (${distinct_sales_rows}))
