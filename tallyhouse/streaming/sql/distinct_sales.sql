SELECT DISTINCT * EXCLUDE (line_no, received_on) FROM shop_orders
