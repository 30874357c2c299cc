SELECT min(line_no) AS line_no, * EXCLUDE (line_no), count(*) AS copies
FROM (
    SELECT line_no,
        CASE WHEN isfinite(COLUMNS(* EXCLUDE (line_no, quality)))
            THEN COLUMNS(* EXCLUDE (line_no, quality)) END,
        quality
    FROM wine_samples)
GROUP BY ALL
