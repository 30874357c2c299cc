WITH cells AS (
    SELECT column_name, CASE WHEN isfinite(cell) THEN cell END AS value
    FROM (
        SELECT COLUMNS(* EXCLUDE (l_returnflag, l_linestatus, l_shipdate))::DOUBLE
        FROM (SELECT DISTINCT * FROM lineitem))
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*))))
SELECT column_name, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std,
    min(value) AS min_value, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
    quantile_cont(value, 0.75) AS q3, max(value) AS max_value
FROM cells
GROUP BY column_name
