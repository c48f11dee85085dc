-- uses: negative_review_rows
WITH keywords AS (
    SELECT DISTINCT category_id, lower(unnest(keywords)) AS keyword FROM complaint_taxonomy
), hits AS (
    SELECT review_seq, category_id, count(*) AS n_hits
    FROM negative_review_rows
    JOIN keywords ON keyword != '' AND CASE WHEN contains(lower(review_comment_message), keyword) THEN regexp_matches(
        lower(review_comment_message), '(^|[^\p{L}\p{N}])' || regexp_escape(keyword) || '($|[^\p{L}\p{N}])'
    ) END
    GROUP BY review_seq, category_id
    QUALIFY row_number() OVER (PARTITION BY review_seq ORDER BY count(*) DESC, category_id) = 1
)
SELECT review_seq, order_id, coalesce(category_id, 8) AS category_id, coalesce(n_hits, 0)::INTEGER AS n_hits
FROM negative_review_rows
LEFT JOIN hits USING (review_seq)
