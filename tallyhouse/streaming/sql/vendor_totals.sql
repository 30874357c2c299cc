SELECT partner_id, party_name AS vendor_name, is_new, count(*) - count(fault) AS bill_count,
    count(fault) AS skipped_count,
    sum(if(fault IS NULL, amount, 0))::DECIMAL(30, 2) AS billed_amount
FROM (${partnered_lines})
WHERE feed = 'purchases' AND partner_id IS NOT NULL
GROUP BY ALL
