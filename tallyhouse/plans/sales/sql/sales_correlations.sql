WITH measures AS (${order_measures})
SELECT a.measure AS measure_a, b.measure AS measure_b,
    CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
        THEN corr(a.value, b.value) END AS correlation
FROM measures a JOIN measures b USING (line_no)
GROUP BY ALL
