SELECT measure, count(*) AS n, q1, median, q3,
    least(q1, min(value) FILTER (side IS NULL)) AS whisker_low,
    greatest(q3, max(value) FILTER (side IS NULL)) AS whisker_high,
    count(side) AS outlier_count
FROM (${boxed_wine_values})
GROUP BY measure, q1, median, q3
