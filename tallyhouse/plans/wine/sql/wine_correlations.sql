WITH measures AS (${wine_values}),
pairs AS (
    SELECT a.measure AS measure_a, b.measure AS measure_b,
        if(b.value IS NULL, NULL, a.value) AS x, if(a.value IS NULL, NULL, b.value) AS y
    FROM measures a JOIN measures b USING (line_no))
SELECT measure_a, measure_b, count(x) AS n,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM pairs
GROUP BY ALL
