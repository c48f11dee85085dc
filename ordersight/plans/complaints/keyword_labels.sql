-- uses: keyword_categories, last_review
SELECT order_id, category_id, n_hits
FROM keyword_categories
SEMI JOIN last_review USING (review_seq)
WHERE order_id IN (SELECT order_id FROM market_orders)
