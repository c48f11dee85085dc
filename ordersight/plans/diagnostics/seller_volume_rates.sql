-- uses: seller_scorecard
SELECT seller_id, n_orders, bad_review_rate FROM seller_scorecard WHERE n_orders >= 10
