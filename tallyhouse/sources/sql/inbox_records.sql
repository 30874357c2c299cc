-- The records below the headers, with missing values as null. A malformed one has no fields.
SELECT line_no, feed,
    CASE WHEN len(cells) <= CASE WHEN feed IN ('shop', 'wine') THEN 12
                                 WHEN feed = 'employees' THEN 5 ELSE 6 END THEN [
        if(feed IN ('shop', 'wine') AND c IN ('NA', 'N/A', 'NaN', 'null', 'NULL'),
            NULL, nullif(c, ''))
        FOR c IN cells] END AS fields
FROM (${inbox_fields})
WHERE NOT is_header
