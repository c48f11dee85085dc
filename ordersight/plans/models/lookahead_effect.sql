-- uses: prior_history, resolved_history, baseline_scores
WITH counts AS (
    SELECT 'since_purchase' AS model, order_id, seller_n, seller_bad_sum FROM prior_history
    UNION ALL
    SELECT 'since_known', order_id, seller_n, seller_bad_sum FROM resolved_history
), scored AS (
    SELECT model, actual,
        coalesce((seller_bad_sum + 20 * constant_baseline_score) / (seller_n + 20), constant_baseline_score) AS score
    FROM counts
    JOIN baseline_scores USING (order_id)
), compared AS (
    SELECT *, avg(actual) OVER (PARTITION BY model ORDER BY score DESC) AS precision_here,
        sum(1 - actual) OVER (PARTITION BY model ORDER BY score)
            - sum(1 - actual) OVER (PARTITION BY model, score) / 2 AS good_beaten
    FROM scored
    WHERE score IS NOT NULL
)
SELECT model, count(score) AS n_orders, count(*) FILTER (actual = 1) AS n_bad,
    avg(good_beaten) FILTER (actual = 1) / nullif(n_orders - n_bad, 0) AS roc_auc,
    avg(precision_here) FILTER (actual = 1) AS pr_auc,
    avg(pow(score - actual, 2)) AS brier_score
FROM (VALUES ('since_purchase'), ('since_known')) models(model)
LEFT JOIN compared USING (model)
GROUP BY model
