-- uses: order_features
SELECT * EXCLUDE (customer_unique_id, bad_review) FROM order_features WHERE bad_review IS NULL
