-- uses: keyword_labels, current_labels, category_names
WITH compared AS (
    SELECT logged.category_id AS logged_id, guessed.category_id AS guessed_id
    FROM keyword_labels guessed
    JOIN current_labels logged USING (order_id)
    WHERE logged.category_id BETWEEN 1 AND 8
)
SELECT category_id, category_name,
    count(*) FILTER (logged_id = category_id) AS n_logged,
    count(*) FILTER (guessed_id = category_id) AS n_predicted,
    count(*) FILTER (logged_id = guessed_id) AS n_agreed,
    n_agreed / nullif(n_predicted, 0) AS precision,
    n_agreed / nullif(n_logged, 0) AS recall
FROM (SELECT *, unnest(list_distinct([logged_id, guessed_id])) AS category_id FROM compared)
LEFT JOIN category_names USING (category_id)
GROUP BY category_id, category_name
