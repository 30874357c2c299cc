-- A file is consumed from its start: by a valid record where there is one, else by one line.
WITH syntax AS (SELECT '("(?:[^"]|"")*"|[^",\n]*?)' AS field),
cut AS (
    SELECT file_id, feed, field, list_filter(regexp_extract_all(
        regexp_replace(content, '^\x{FEFF}', '') || chr(13) || chr(10),
        '(?:' || field || '(?:,' || field || ')*|[^\n]*?)\r?\n'),
        lambda r: NOT regexp_full_match(r, '\r?\n')) AS records
    FROM inbox_files, syntax WHERE feed IN ('purchases', 'sales', 'products')),
texts AS (
    SELECT file_id, feed, field, generate_subscripts(records, 1) - 1 AS record_no,
        regexp_replace(unnest(records), '\r?\n\z', ',') AS text
    FROM cut),
split AS (
    SELECT file_id, feed, record_no, CASE WHEN regexp_full_match(text, '(?:' || field || ',)*') THEN [
        nullif(if(f[1] = '"', replace(f[2:-2], '""', '"'), f), '')
        FOR f IN regexp_extract_all(text, field || ',', 1)] END AS cells
    FROM texts),
placed AS (
    SELECT r.*, len(h.cells) AS width, [
        if(title IS NULL, 0, len(h.cells) + 1 - list_position(list_reverse(h.cells), title))
        FOR title IN if(r.feed = 'products',
            [NULL, 'Nombre', NULL, 'Precio', NULL, 'Categoría', 'Disponible', 'Descripción'],
            [if(r.feed = 'sales', 'Cliente', 'Proveedor'), 'Producto', 'Cantidad', 'Precio Unitario',
                'Fecha Orden', NULL, NULL, NULL])] AS places
    FROM split r JOIN split h ON h.file_id = r.file_id AND h.record_no = 0
    WHERE r.record_no > 0),
judged AS (
    SELECT *, CASE WHEN list_count(places) < 8 THEN 'bad_header'
                   WHEN len(cells) <= width THEN 'ok' ELSE 'malformed' END AS status,
        if(status = 'ok', [cells[place] FOR place IN places], NULL) AS v
    FROM placed)
SELECT file_id, record_no, feed, status, v[1] AS party_name, v[2] AS product_name, v[3] AS quantity,
    v[4] AS price, v[5] AS order_date, v[6] AS category, v[7] AS available, v[8] AS description
FROM judged
