-- uses: last_review, item_rollup
SELECT order_id,
    review_score <= 2 AS bad_review,
    CASE WHEN order_delivered_customer_date IS NOT NULL
        THEN (order_delivered_customer_date > order_estimated_delivery_date) IS TRUE END AS is_late,
    (order_status IN ('canceled', 'unavailable')) IS TRUE AS is_canceled_or_unavailable,
    (bad_review OR is_late OR is_canceled_or_unavailable) IS TRUE AS bad_outcome_any,
    (epoch_us(order_delivered_customer_date) - epoch_us(order_estimated_delivery_date)) / 86400e6 AS days_late,
    (epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 86400e6 AS delivery_days,
    (epoch_us(order_estimated_delivery_date) - epoch_us(order_purchase_timestamp)) / 86400e6
        AS estimated_delivery_days,
    review_comment_message IS NOT NULL AS has_review_comment,
    total_item_price + total_freight_value AS order_value
FROM market_orders
LEFT JOIN last_review USING (order_id)
LEFT JOIN item_rollup USING (order_id)
