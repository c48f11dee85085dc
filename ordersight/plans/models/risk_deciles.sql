-- uses: baseline_scores
WITH positions AS (
    SELECT scores, unnest(range(11)) * (len(scores) - 1) AS tenths
    FROM (SELECT list_sort(list(seller_heuristic_score)) AS scores FROM baseline_scores
        WHERE seller_heuristic_score IS NOT NULL)
), edges AS (
    SELECT DISTINCT low + (high - low) * (tenths % 10 / 10) AS edge
    FROM (SELECT tenths, scores[tenths // 10 + 1] AS low, scores[(tenths + 9) // 10 + 1] AS high FROM positions)
)
SELECT order_id, seller_heuristic_score AS score,
    CASE WHEN seller_heuristic_score IS NOT NULL AND (SELECT count(*) FROM edges) > 1
        THEN greatest((SELECT count(*) FROM edges WHERE edge < seller_heuristic_score) - 1, 0)
    END::INTEGER AS risk_decile
FROM baseline_scores
