SELECT * FROM (${cleaned_sales_rows})
WHERE purchase_date IS NOT NULL AND length(customer_gender) <= 20 AND length(product_name) <= 100
    AND greatest(length(product_category), length(payment_method), length(shipping_region)) <= 50
QUALIFY line_no = min(line_no) OVER (PARTITION BY order_id)
