-- uses: risk_deciles, baseline_scores
SELECT risk_decile, count(*) AS n_orders, avg(score) AS mean_predicted, avg(actual) AS mean_actual
FROM risk_deciles
JOIN baseline_scores USING (order_id)
WHERE risk_decile IS NOT NULL
GROUP BY risk_decile
