-- uses: buyer_orders
SELECT customer_unique_id, first(order_id ORDER BY order_no) AS first_order_id,
    min(order_purchase_timestamp) AS first_purchase,
    first(bad_review ORDER BY order_no) FILTER (bad_review IS NOT NULL) AS first_bad_review,
    count(*) AS n_orders, count(*) > 1 AS repurchased,
    coalesce(sum(order_value) FILTER (order_no > 1), 0) AS downstream_value
FROM buyer_orders
GROUP BY customer_unique_id
