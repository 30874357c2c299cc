WITH charted AS (${charted_wine_values}),
axes AS (
    SELECT measure, min(value) AS lo, max(value) AS hi, (max(value) - min(value)) / bins AS w,
        stddev_samp(value) * pow(count(*), -0.2) AS h
    FROM charted GROUP BY measure, bins HAVING min(value) < max(value)),
curves AS (
    SELECT measure, point_no, x,
        w / (h * sqrt(2 * pi())) * sum(exp(-pow((x - value) / h, 2) / 2)) AS height
    FROM (
        SELECT *, lo + (point_no - 1) * (hi - lo) / 199 AS x
        FROM (SELECT *, unnest(range(1, 201))::INT AS point_no FROM axes))
    JOIN charted USING (measure)
    GROUP BY measure, point_no, x, w, h)
SELECT measure, point_no, x, if(height < 1e-12, 0, height) AS y FROM curves
