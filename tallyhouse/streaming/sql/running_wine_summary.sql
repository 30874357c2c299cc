SELECT measure, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std,
    min(value) AS min_value, max(value) AS max_value,
    CASE WHEN count(DISTINCT value) FILTER (grade IS NOT NULL) > 1
            AND count(DISTINCT grade) FILTER (value IS NOT NULL) > 1
        THEN corr(value, grade) END AS quality_correlation
FROM (${wine_values})
GROUP BY measure
