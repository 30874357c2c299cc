SELECT grade AS quality, measure, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std,
    quantile_cont(value, 0.5) AS median
FROM (${wine_values})
WHERE grade IS NOT NULL AND measure <> 'quality'
GROUP BY grade, measure
