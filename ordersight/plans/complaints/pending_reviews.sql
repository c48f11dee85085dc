-- uses: negative_reviews
SELECT * FROM negative_reviews ANTI JOIN label_log USING (order_id)
