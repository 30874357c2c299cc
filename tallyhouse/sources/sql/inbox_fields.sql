-- Every non-empty inbox line as a list of unquoted fields, which is null if its quoting is broken.
WITH marked AS (
    SELECT *, line_no = min(line_no) OVER (PARTITION BY feed, file_name) AS is_header,
        if(feed = 'wine', ';', ',') AS mark, '("(?:[^"]|"")*"|[^"' || mark || ']*)' || mark AS field
    FROM inbox_lines),
texts AS (SELECT *, if(is_header AND body[1] = chr(65279), body[2:], body) AS line FROM marked)
SELECT line_no, feed, file_name, is_header,
    CASE WHEN regexp_full_match(line || mark, '(?:' || field || ')*') THEN [
        if(f[1] = '"', replace(f[2:-2], '""', '"'), f)
        FOR f IN regexp_extract_all(line || mark, field, 1)] END AS cells
FROM texts
WHERE line <> ''
