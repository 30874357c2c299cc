SELECT order_id, order_name, if(count(b.bill_id) > 0, 'billed', 'no_invoice') AS status,
    count(b.bill_id) AS bill_count, min(b.bill_id) AS bill_id,
    arg_min(b.state, b.bill_id) AS bill_state
FROM erp_purchase_orders LEFT JOIN erp_vendor_bills b ON origin = order_name
GROUP BY order_id, order_name
