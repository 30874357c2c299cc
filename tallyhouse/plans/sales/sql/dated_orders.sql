SELECT *, date_trunc('month', purchase_date)::DATE AS month_start
FROM (${cleaned_sales_rows})
WHERE purchase_date IS NOT NULL
