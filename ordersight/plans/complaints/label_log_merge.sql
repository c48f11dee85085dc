-- uses: classifier_reply_validation, current_labels
WITH incoming AS (
    SELECT order_id, arg_max(category_id, batch_id) AS label FROM classifier_reply_validation GROUP BY order_id
)
SELECT order_id, coalesce(label, logged.category_id) AS category_id, logged.category_id AS previous_category_id,
    CASE WHEN logged.category_id IS NULL THEN 'inserted' WHEN label != logged.category_id THEN 'updated'
        ELSE 'unchanged' END AS change_type
FROM current_labels logged
FULL JOIN incoming USING (order_id)
