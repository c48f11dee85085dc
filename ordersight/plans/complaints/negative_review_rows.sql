SELECT review_seq, order_id, review_score, review_comment_message
FROM order_reviews
WHERE review_score <= 2 AND regexp_matches(review_comment_message, '[^\t-\r\x{85}\p{Z}]')
