SELECT customer_id, arg_min(customer_gender, line_no) AS gender,
    arg_min(customer_age, line_no) AS age,
    count(DISTINCT (customer_gender, customer_age)) AS variant_count
FROM (${filled_sales_rows})
GROUP BY customer_id
