-- uses: seller_scorecard, order_outcomes
WITH rated AS (
    SELECT *, (bad_review_count + 20 * (SELECT avg(bad_review::DOUBLE) FROM order_outcomes)) / (n_orders + 20)
        AS bad_review_rate_smoothed
    FROM seller_scorecard
)
SELECT *, row_number() OVER (ORDER BY bad_review_rate_smoothed DESC, seller_id) AS risk_rank FROM rated
