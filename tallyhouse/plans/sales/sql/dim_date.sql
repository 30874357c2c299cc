SELECT row_number() OVER (ORDER BY min(line_no)) AS date_id, purchase_date,
    day(purchase_date)::INT AS day, month(purchase_date)::INT AS month,
    year(purchase_date)::INT AS year, dayname(purchase_date) AS weekday
FROM (${filled_sales_rows})
WHERE purchase_date IS NOT NULL
GROUP BY purchase_date
