-- uses: entity_scorecards, category_rates, region_rates
WITH rated AS (
    SELECT entity_type AS dimension, entity_id AS name, n_orders, bad_review_rate AS rate
    FROM entity_scorecards
    WHERE n_orders >= 10 AND bad_review_rate IS NOT NULL
    UNION ALL SELECT 'primary_category', primary_category, n_orders, bad_review_rate FROM category_rates
    UNION ALL SELECT dimension, place, n_orders, bad_review_rate FROM region_rates WHERE dimension LIKE '%state'
), centred AS (
    SELECT *, rate - sum(rate * n_orders) OVER peers / sum(n_orders) OVER peers AS deviation
    FROM rated
    WINDOW peers AS (PARTITION BY dimension)
)
SELECT dimension, count(*) AS n_groups,
    first(name ORDER BY rate DESC, name) AS worst_group, max(rate) AS worst_rate,
    last(name ORDER BY rate DESC, name) AS best_group, min(rate) AS best_rate,
    max(rate) - min(rate) AS rate_spread,
    sqrt(sum(n_orders * deviation * deviation) / sum(n_orders)) AS weighted_std
FROM centred
GROUP BY dimension
