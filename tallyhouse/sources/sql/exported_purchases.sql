SELECT nullif(COLUMNS(* EXCLUDE (line_no)), '') FROM purchase_feed
