SELECT alcohol, quality, count(*) AS sample_count
FROM (${wine_deduplicate})
WHERE alcohol IS NOT NULL AND quality IS NOT NULL
GROUP BY ALL
