-- uses: baseline_scores
WITH placed AS (
    SELECT actual = 1 AS is_bad, order_value, count(*) OVER () AS n,
        row_number() OVER (ORDER BY seller_heuristic_score DESC NULLS LAST, order_id) AS place
    FROM baseline_scores
), flagged AS (
    SELECT *, greatest(round_even(n * k_pct / 100, 0), 1)::BIGINT AS n_flagged, is_bad AND place <= n_flagged AS caught
    FROM (SELECT *, unnest([1, 5, 10, 20]) AS k_pct FROM placed)
)
SELECT k_pct, n_flagged,
    count(*) FILTER (caught) / n_flagged AS precision,
    count(*) FILTER (caught) / nullif(count(*) FILTER (is_bad), 0) AS recall,
    coalesce(sum(order_value) FILTER (caught), 0) AS bad_order_value_captured,
    CASE WHEN sum(order_value) FILTER (is_bad) > 0
        THEN 100 * bad_order_value_captured / sum(order_value) FILTER (is_bad)
    END AS pct_of_total_bad_value_captured
FROM flagged
GROUP BY k_pct, n_flagged
