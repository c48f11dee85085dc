-- uses: earlier_outcomes, time_split
WITH tried AS (
    SELECT *, unnest([1, 5, 10, 20, 50, 100]) AS k
    FROM earlier_outcomes
    WHERE order_id IN (SELECT order_id FROM time_split WHERE split = 'test')
), scored AS (
    SELECT k, bad, coalesce((product_bad_sum + k * category_bad_rate) / (product_n + k), category_bad_rate) AS score
    FROM tried
), compared AS (
    SELECT *, avg(bad) OVER (PARTITION BY k ORDER BY score DESC) AS precision_here,
        sum(1 - bad) OVER (PARTITION BY k ORDER BY score) - sum(1 - bad) OVER (PARTITION BY k, score) / 2 AS good_beaten
    FROM scored
    WHERE score IS NOT NULL
)
SELECT k, (SELECT count(*) FROM time_split WHERE split = 'test') AS n_orders,
    avg(good_beaten) FILTER (bad = 1) / nullif(sum(1 - bad), 0) AS roc_auc,
    avg(precision_here) FILTER (bad = 1) AS pr_auc,
    avg(pow(score - bad, 2)) AS brier_score
FROM (SELECT unnest([1, 5, 10, 20, 50, 100]) AS k)
LEFT JOIN compared USING (k)
GROUP BY k
