WITH cells AS (
    SELECT *, column_name IN ('order_id', 'customer_id', 'customer_age', 'product_price',
        'quantity', 'order_total') AS is_number
    FROM (SELECT COLUMNS(* EXCLUDE (line_no, received_on))::TEXT FROM (${distinct_sales_rows}))
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*))))
SELECT column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
    count(*) FILTER (if(is_number, try_cast(cell AS DOUBLE) = 0, cell = '0')) AS zero_count,
    count(DISTINCT cell) AS distinct_count,
    max(length(cell)::INT) FILTER (NOT is_number) AS max_length
FROM cells
GROUP BY column_name
