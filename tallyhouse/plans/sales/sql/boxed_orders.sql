-- Each order with its gender's quartiles, and the side on which it lies beyond their fences.
WITH totals AS (SELECT *, order_total::DOUBLE AS value FROM (${analysed_orders}))
SELECT *, CASE WHEN value < q1 - 1.5 * (q3 - q1) - 1e-9 THEN 'low'
               WHEN value > q3 + 1.5 * (q3 - q1) + 1e-9 THEN 'high' END AS side
FROM totals JOIN (
    SELECT gender, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
        quantile_cont(value, 0.75) AS q3
    FROM totals GROUP BY gender) USING (gender)
