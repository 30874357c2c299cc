SELECT *, if(feed = 'purchases', quantity, 0) AS bought, if(feed = 'sales', quantity, 0) AS sold
FROM (${order_file_lines})
WHERE fault IS NULL
