-- Each value with its measure's quartiles, and the side on which it lies beyond their fences.
WITH present AS (
    SELECT * FROM (${wine_values})
    WHERE measure IN ('volatile_acidity', 'total_sulfur_dioxide') AND value IS NOT NULL)
SELECT *, CASE WHEN value < q1 - 1.5 * (q3 - q1) - 1e-9 THEN 'low'
               WHEN value > q3 + 1.5 * (q3 - q1) + 1e-9 THEN 'high' END AS side
FROM present JOIN (
    SELECT measure, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
        quantile_cont(value, 0.75) AS q3
    FROM present GROUP BY measure) USING (measure)
