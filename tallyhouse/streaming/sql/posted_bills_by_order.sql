SELECT order_id, if(count(bill_id) > 0, 'billed', 'no_invoice') AS status,
    count(bill_id) AS posted_bills,
    coalesce(sum(amount_untaxed), 0)::DECIMAL(24, 2) AS posted_amount,
    (min(invoice_date) - order_date)::INT AS days_to_bill
FROM erp_purchase_orders LEFT JOIN erp_vendor_bills b ON origin = order_name AND b.state = 'posted'
GROUP BY order_id, order_date
