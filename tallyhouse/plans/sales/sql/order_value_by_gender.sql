SELECT gender, count(*) AS n, avg(value) AS mean, q1, median, q3,
    least(q1, min(value) FILTER (side IS NULL)) AS whisker_low,
    greatest(q3, max(value) FILTER (side IS NULL)) AS whisker_high,
    count(side) AS outlier_count
FROM (${boxed_orders})
GROUP BY gender, q1, median, q3
