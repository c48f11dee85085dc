SELECT order_id, category_id
FROM label_log
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY log_seq DESC) = 1
