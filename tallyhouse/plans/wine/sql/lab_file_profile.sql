WITH syntax AS (SELECT '("(?:[^"]|"")*"|[^";]*);' AS field),
cut AS (
    SELECT file_id, list_filter(
        regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n'),
        lambda line: line <> '') AS lines
    FROM inbox_files WHERE feed = 'lab'),
split AS (
    SELECT file_id, line_no, CASE WHEN regexp_full_match(line, '(?:' || field || ')*') THEN [
        if(f[1] = '"', replace(f[2:-2], '""', '"'), f)
        FOR f IN regexp_extract_all(line, field, 1)] END AS cells
    FROM (SELECT file_id, generate_subscripts(lines, 1) AS line_no, unnest(lines) || ';' AS line
          FROM cut), syntax),
present AS (
    FROM (
        SELECT r.file_id, r.line_no, unnest(h.cells) AS title, unnest(r.cells) AS text
        FROM split r JOIN split h ON h.file_id = r.file_id AND h.line_no = 1
        WHERE r.line_no > 1 AND len(r.cells) <= len(h.cells)
            AND list_unique(h.cells) = len(h.cells) AND NOT list_contains(h.cells, ''))
    WHERE text NOT IN ('', 'NA', 'N/A', 'NaN', 'null', 'NULL')),
measures AS (
    SELECT title FROM present GROUP BY title
    HAVING bool_and(regexp_full_match(text, '-?[0-9]{1,30}([.][0-9]+)?([eE][-+]?[0-9]{1,2})?'))),
typed AS (
    SELECT *, if(title IN (FROM measures), try_cast(text AS DOUBLE) + 0, NULL) AS value FROM present),
records AS (
    SELECT DISTINCT list({title: title, value: value, text: if(value IS NULL, text, '')}
        ORDER BY title) AS cells
    FROM typed GROUP BY file_id, line_no),
numbers AS MATERIALIZED (
    SELECT id, unnest(cells, recursive := true)
    FROM (SELECT row_number() OVER () AS id, cells FROM records)),
pairs AS (
    SELECT a.title AS measure_a, b.title AS measure_b, count(*) AS n,
        if(min(a.value) < max(a.value) AND min(b.value) < max(b.value), corr(a.value, b.value), NULL)
            AS correlation
    FROM numbers a JOIN numbers b USING (id) GROUP BY ALL),
summaries AS (
    SELECT title AS measure_a, title AS measure_b, avg(value) AS mean, stddev_samp(value) AS std,
        min(value) AS min_value, quantile_cont(value, 0.5) AS median, max(value) AS max_value
    FROM numbers GROUP BY ALL)
SELECT * REPLACE (coalesce(n, 0) AS n)
FROM (SELECT a.title AS measure_a, b.title AS measure_b FROM measures a, measures b)
LEFT JOIN pairs USING (measure_a, measure_b) LEFT JOIN summaries USING (measure_a, measure_b)
