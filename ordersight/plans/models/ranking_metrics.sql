-- uses: baseline_scores
WITH scored AS (
    SELECT 'constant_baseline' AS model, actual, constant_baseline_score AS score FROM baseline_scores
    UNION ALL
    SELECT 'seller_heuristic', actual, seller_heuristic_score FROM baseline_scores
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
FROM (VALUES ('constant_baseline'), ('seller_heuristic')) models(model)
LEFT JOIN compared USING (model)
GROUP BY model
