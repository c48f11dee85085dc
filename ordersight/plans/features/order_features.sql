-- uses: earlier_outcomes
SELECT order_id, customer_unique_id, bad_review, primary_category, total_item_price, total_freight_value,
    primary_payment_type, max_installments, customer_state, customer_seller_distance_km, estimated_delivery_days,
    month(order_purchase_timestamp)::INTEGER AS purchase_month,
    CASE WHEN purchase_month IN (12, 1, 2) THEN 'summer' WHEN purchase_month <= 5 THEN 'autumn'
        WHEN purchase_month <= 8 THEN 'winter' WHEN purchase_month <= 11 THEN 'spring' END AS purchase_season,
    (seller_bad_sum + 20 * global_bad_rate) / (seller_n + 20) AS seller_bad_review_rate_smoothed,
    (seller_late_sum + 20 * global_late_rate) / (seller_late_n + 20) AS seller_late_rate_smoothed,
    seller_n AS seller_n_orders_to_date,
    (product_bad_sum + 20 * category_bad_rate) / (product_n + 20) AS product_bad_review_rate_smoothed,
    product_n AS product_n_orders_to_date
FROM earlier_outcomes
