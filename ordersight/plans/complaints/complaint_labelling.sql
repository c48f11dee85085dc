-- uses: negative_reviews, keyword_labels, current_labels, category_names
WITH labelled AS (
    SELECT order_id, coalesce(logged.category_id, guessed.category_id) AS category_id,
        logged.category_id IS NOT NULL AS from_log
    FROM keyword_labels guessed
    LEFT JOIN current_labels logged USING (order_id)
)
SELECT order_id, review_score, review_comment_message, category_id, category_name, from_log
FROM negative_reviews
JOIN labelled USING (order_id)
LEFT JOIN category_names USING (category_id)
