-- uses: negative_review_rows, last_review
SELECT order_id, review_score, review_comment_message
FROM negative_review_rows
SEMI JOIN last_review USING (review_seq)
WHERE order_id IN (SELECT order_id FROM market_orders)
