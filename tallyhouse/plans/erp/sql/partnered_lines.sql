-- Order lines with the partner and running number that an import of their feed alone gives them.
WITH lines AS (${order_file_lines}),
names AS (
    SELECT feed, party_name, min(line_no) AS first_line,
        (SELECT min(partner_id) FROM erp_partners WHERE name = party_name) AS known_id
    FROM lines WHERE amount IS NOT NULL AND party_name IS NOT NULL GROUP BY feed, party_name),
parties AS (
    SELECT feed, party_name, known_id IS NULL AS is_new,
        coalesce(known_id, (SELECT coalesce(max(partner_id), 0) FROM erp_partners)
            + row_number() OVER (PARTITION BY feed, known_id ORDER BY first_line)) AS partner_id
    FROM names)
SELECT l.*, partner_id, is_new,
    row_number() OVER (PARTITION BY l.feed, fault ORDER BY line_no) AS sequence
FROM lines l
LEFT JOIN parties p ON p.feed = l.feed AND p.party_name = if(amount IS NULL, NULL, l.party_name)
