-- One row per distinct sample and measure, missing values included.
SELECT * FROM (
    SELECT * EXCLUDE (copies) REPLACE (quality::DOUBLE AS quality), quality AS grade
    FROM (${wine_deduplicate}))
UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (line_no, grade))))
