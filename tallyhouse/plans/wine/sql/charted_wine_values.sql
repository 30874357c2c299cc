SELECT measure, value, if(measure = 'quality', 10, 20) AS bins
FROM (${wine_values})
WHERE measure IN ('alcohol', 'quality', 'ph') AND value IS NOT NULL
