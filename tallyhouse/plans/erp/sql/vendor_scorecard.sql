SELECT partner_id, count(*) AS order_count, count(*) FILTER (verdict = 'matched') AS matched_count,
    sum(received_units) / nullif(sum(ordered_units), 0) AS fill_rate,
    sum(ordered_amount)::DECIMAL(30, 2) AS ordered_amount,
    sum(billed_amount)::DECIMAL(30, 2) AS billed_amount
FROM (${three_way_match}) JOIN erp_purchase_orders USING (order_id)
GROUP BY partner_id
