WITH progress AS (
    SELECT order_id, state,
        EXISTS (SELECT 1 FROM erp_order_lines l
                WHERE l.order_id = o.order_id AND product_id IS NOT NULL)
            AND (SELECT count(*) FROM erp_purchase_orders WHERE order_name = o.order_name) = 1
            AS workable,
        (SELECT count(*) FROM erp_receipts WHERE origin = order_name AND state = 'ready') AS ready,
        (SELECT count(*) FROM erp_receipts WHERE origin = order_name AND state = 'done') AS done,
        (SELECT arg_min(state, bill_id) FROM erp_vendor_bills
         WHERE origin = order_name AND state IN ('draft', 'posted')) AS first_bill
    FROM erp_purchase_orders o
    WHERE state IN ('draft', 'purchase'))
SELECT order_id,
    CASE WHEN NOT workable THEN 'blocked'
         WHEN state = 'draft' OR ready + done = 0 THEN 'confirm'
         WHEN ready > 0 THEN 'receive'
         WHEN first_bill IS NULL THEN 'bill'
         WHEN first_bill = 'draft' THEN 'post'
         ELSE 'complete' END AS resume_at,
    (workable AND ready + done = 0)::BIGINT AS receipts_created,
    if(workable, ready + receipts_created, 0) AS receipts_validated,
    (workable AND first_bill IS NULL)::BIGINT AS bills_created,
    (workable AND first_bill IS DISTINCT FROM 'posted')::BIGINT AS bills_posted
FROM progress
