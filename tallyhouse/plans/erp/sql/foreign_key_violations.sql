WITH pointers (table_name, column_name, row_id, missing_id) AS (
    SELECT 'erp_purchase_orders', 'partner_id', order_id, partner_id FROM erp_purchase_orders
    UNION ALL SELECT 'erp_vendor_bills', 'partner_id', bill_id, partner_id FROM erp_vendor_bills
    UNION ALL SELECT 'erp_order_lines', 'product_id', line_id, product_id FROM erp_order_lines
    UNION ALL SELECT 'erp_order_lines', 'order_id', line_id, order_id FROM erp_order_lines
    UNION ALL SELECT 'erp_receipt_lines', 'product_id', move_id, product_id FROM erp_receipt_lines
    UNION ALL SELECT 'erp_receipt_lines', 'receipt_id', move_id, receipt_id FROM erp_receipt_lines),
targets (column_name, missing_id) AS (
    SELECT 'partner_id', partner_id FROM erp_partners
    UNION ALL SELECT 'product_id', product_id FROM erp_products
    UNION ALL SELECT 'order_id', order_id FROM erp_purchase_orders
    UNION ALL SELECT 'receipt_id', receipt_id FROM erp_receipts)
SELECT * FROM pointers ANTI JOIN targets USING (column_name, missing_id)
WHERE missing_id IS NOT NULL
