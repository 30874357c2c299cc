WITH charted AS (${charted_wine_values}),
axes AS (
    SELECT measure, bins, min(value) - if(min(value) = max(value), 0.5, 0) AS lo,
        max(value) + if(min(value) = max(value), 0.5, 0) AS hi
    FROM charted GROUP BY measure, bins),
edges AS (
    SELECT *, lo + (bin_no - 1) * ((hi - lo) / bins) AS left_edge,
        if(bin_no = bins, hi, lo + bin_no * ((hi - lo) / bins)) AS right_edge
    FROM (SELECT *, unnest(range(1, bins + 1))::INT AS bin_no FROM axes))
SELECT measure, bin_no, left_edge, right_edge,
    count(*) FILTER (value >= left_edge AND (value < right_edge OR bin_no = bins)) AS n
FROM edges JOIN charted USING (measure, bins)
GROUP BY ALL
