-- uses: seller_scores
SELECT * EXCLUDE (split, order_purchase_timestamp) FROM seller_scores WHERE split = 'test'
