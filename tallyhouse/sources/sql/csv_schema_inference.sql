WITH lines AS (${inbox_fields}),
titles AS (
    SELECT feed, file_name, len(cells) AS width, generate_subscripts(cells, 1) AS column_no,
        unnest(cells) AS column_name
    FROM lines WHERE is_header),
contents AS (
    SELECT t.*, line_no, cells[column_no] AS cell,
        if(cell IN ('', 'NA', 'N/A', 'NaN', 'null', 'NULL'), NULL, cell) AS value
    FROM titles t LEFT JOIN lines l
        ON l.feed = t.feed AND l.file_name = t.file_name AND NOT is_header AND len(cells) <= width)
SELECT feed, file_name, column_no::INT AS column_no, column_name,
    CASE WHEN bool_and(regexp_full_match(value, '-?\d{1,18}')) THEN 'bigint'
         WHEN bool_and(regexp_full_match(value, '-?\d{1,30}([.]\d+)?([eE][-+]?\d\d?)?'))
         THEN 'double' ELSE 'string' END AS inferred_type,
    count(value) AS value_count, count(line_no) - count(value) AS null_count
FROM contents
GROUP BY feed, file_name, column_no, column_name
