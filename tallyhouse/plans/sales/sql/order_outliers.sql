SELECT line_no, order_id, gender, order_total, side FROM (${boxed_orders}) WHERE side IS NOT NULL
