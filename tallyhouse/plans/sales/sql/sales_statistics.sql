WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY measure, value) AS times FROM (${order_measures})),
figures AS (
    SELECT measure, avg(value) AS mean, quantile_cont(value, 0.5) AS median,
        first(value ORDER BY times DESC, value) AS mode
    FROM counted GROUP BY measure)
SELECT statistic,
    max(figure) FILTER (measure = 'age') AS age,
    max(figure) FILTER (measure = 'unit_price') AS unit_price,
    max(figure) FILTER (measure = 'quantity') AS quantity,
    max(figure) FILTER (measure = 'order_total') AS order_total
FROM figures UNPIVOT (figure FOR statistic IN (mean, median, mode))
GROUP BY statistic
