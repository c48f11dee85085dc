-- uses: feature_table, train_rates
SELECT order_id, split, order_purchase_timestamp, bad_review::INTEGER AS actual,
    (SELECT bad_rate FROM train_rates) AS constant_baseline_score,
    coalesce(seller_bad_review_rate_smoothed, (SELECT bad_rate FROM train_rates)) AS seller_heuristic_score,
    coalesce(total_item_price, 0) + coalesce(total_freight_value, 0) AS order_value
FROM feature_table
