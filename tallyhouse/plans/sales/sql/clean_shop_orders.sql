SELECT * EXCLUDE (received_on) FROM (${cleaned_sales_rows})
