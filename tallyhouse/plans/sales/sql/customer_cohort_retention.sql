WITH known AS (SELECT * FROM (${dated_orders}) WHERE customer_id <> 0),
cohorts AS (
    SELECT customer_id, min(month_start) AS cohort,
        count(*) OVER (PARTITION BY min(month_start)) AS cohort_size
    FROM known GROUP BY customer_id)
SELECT cohort, date_diff('month', cohort, month_start)::INT AS months_later,
    count(DISTINCT customer_id) AS customers, sum(order_total)::DECIMAL(20, 2) AS total,
    count(DISTINCT customer_id) / cohort_size AS retention
FROM known JOIN cohorts USING (customer_id)
GROUP BY cohort, month_start, cohort_size
