-- One row per row of the relation "accepted" and table of the star, with what identifies it there.
SELECT *, unnest([
    {table_name: 'dim_date', member: [purchase_date::TEXT], own_key: NULL},
    {table_name: 'dim_customer', member: [customer_id::TEXT], own_key: customer_id},
    {table_name: 'dim_product', member: [product_name, product_category, product_price::TEXT],
        own_key: NULL},
    {table_name: 'dim_payment_method', member: [payment_method], own_key: NULL},
    {table_name: 'dim_region', member: [shipping_region], own_key: NULL},
    {table_name: 'fact_sales', member: [order_id::TEXT], own_key: order_id}], max_depth := 2)
FROM accepted
