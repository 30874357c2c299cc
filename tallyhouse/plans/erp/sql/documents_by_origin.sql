SELECT order_id, order_name, r.receipt_id, r.state AS receipt_state, move_id, product_id, qty_done,
    (SELECT min(bill_id) FROM erp_vendor_bills b WHERE b.origin = order_name) AS bill_id
FROM erp_purchase_orders
LEFT JOIN erp_receipts r ON r.origin = order_name
LEFT JOIN erp_receipt_lines m ON m.receipt_id = r.receipt_id
