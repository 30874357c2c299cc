WITH prices AS (
    SELECT product_name, purchase_date, product_price, count(*) AS times
    FROM (${dated_orders}) WHERE product_price > 0 GROUP BY ALL),
days AS (
    SELECT product_name, purchase_date, sum(times) AS times,
        first(product_price ORDER BY prices.times DESC, product_price) AS unit_price
    FROM prices GROUP BY product_name, purchase_date),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY product_name ORDER BY purchase_date)
        - row_number() OVER (PARTITION BY product_name, unit_price ORDER BY purchase_date) AS run
    FROM days)
SELECT product_name, min(purchase_date) AS valid_from,
    lead(min(purchase_date)) OVER (PARTITION BY product_name ORDER BY min(purchase_date))
        AS valid_to,
    unit_price, sum(times)::BIGINT AS order_count
FROM runs
GROUP BY product_name, unit_price, run
