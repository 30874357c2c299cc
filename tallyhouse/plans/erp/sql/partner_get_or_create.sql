WITH unseen AS (
    SELECT * FROM (${order_file_lines})
    WHERE party_name IS NOT NULL AND NOT EXISTS (SELECT 1 FROM erp_partners WHERE name = party_name)
    QUALIFY row_number() OVER (PARTITION BY party_name ORDER BY feed, line_no) = 1)
SELECT *, false AS is_new FROM erp_partners
UNION ALL
SELECT (SELECT coalesce(max(partner_id), 0) FROM erp_partners)
        + row_number() OVER (ORDER BY feed, line_no),
    party_name, (feed = 'sales')::INT, (feed = 'purchases')::INT, true
FROM unseen
