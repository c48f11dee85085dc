SELECT order_id, review_seq, review_score, review_comment_title, review_comment_message, review_answer_timestamp
FROM order_reviews
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY review_seq DESC) = 1
