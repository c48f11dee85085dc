-- uses: order_times, last_review, item_rollup, payment_rollup, order_distance, order_outcomes
SELECT order_id, customer_id, order_status, order_purchase_timestamp,
    order_times.order_approved_at, order_times.order_delivered_carrier_date,
    order_delivered_customer_date, order_estimated_delivery_date,
    customer_unique_id, customer_zip_code_prefix, customer_city, customer_state,
    review_score, review_comment_title, review_comment_message,
    item_rollup.* EXCLUDE (order_id),
    payment_rollup.* EXCLUDE (order_id),
    order_distance.* EXCLUDE (order_id),
    bad_review, is_late, days_late, is_canceled_or_unavailable, delivery_days, estimated_delivery_days,
    has_review_comment, order_value
FROM market_orders
JOIN order_times USING (order_id)
JOIN order_distance USING (order_id)
JOIN order_outcomes USING (order_id)
LEFT JOIN customers USING (customer_id)
LEFT JOIN last_review USING (order_id)
LEFT JOIN item_rollup USING (order_id)
LEFT JOIN payment_rollup USING (order_id)
