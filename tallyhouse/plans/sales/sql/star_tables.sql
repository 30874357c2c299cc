SELECT unnest(['dim_date', 'dim_customer', 'dim_product', 'dim_payment_method', 'dim_region',
    'fact_sales']) AS table_name
