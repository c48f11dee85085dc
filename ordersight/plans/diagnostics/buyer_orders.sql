-- uses: order_facts
SELECT *, row_number() OVER (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp, order_id) AS order_no
FROM order_facts
WHERE customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
