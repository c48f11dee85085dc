-- uses: buyer_orders
WITH buyers AS (
    SELECT *, EXISTS (
        FROM buyer_orders later
        WHERE later.customer_unique_id = opening.customer_unique_id
            AND later.order_purchase_timestamp > opening.order_purchase_timestamp
            AND later.order_purchase_timestamp <= opening.order_purchase_timestamp + INTERVAL 180 DAY
    )::DOUBLE AS came_back
    FROM buyer_orders opening
    WHERE order_no = 1 AND bad_review IS NOT NULL
        AND order_purchase_timestamp <= (SELECT max(order_purchase_timestamp) FROM buyer_orders) - INTERVAL 180 DAY
), weighted AS (
    SELECT bad_review, came_back, row_number() OVER stratum AS member_no,
        count(*) FILTER (bad_review) OVER stratum AS n_bad, count(*) FILTER (NOT bad_review) OVER stratum AS n_good,
        n_bad > 0 AND n_good > 0 AS is_matched,
        CASE WHEN is_matched AND NOT bad_review THEN n_bad / n_good END AS weight
    FROM buyers
    WINDOW stratum AS (
        PARTITION BY customer_state, primary_category, primary_payment_type,
            date_trunc('quarter', order_purchase_timestamp), CASE WHEN order_value > 0 THEN floor(log2(order_value)) END
    )
)
SELECT count(*) FILTER (bad_review) AS n_bad_buyers, count(*) FILTER (NOT bad_review) AS n_good_buyers,
    avg(came_back) FILTER (bad_review) - avg(came_back) FILTER (NOT bad_review) AS naive_difference,
    count(*) FILTER (is_matched AND member_no = 1) AS n_matched_strata,
    count(*) FILTER (is_matched AND bad_review) AS n_matched_bad, count(weight) AS n_matched_good,
    avg(came_back) FILTER (is_matched AND bad_review) AS bad_return_rate,
    sum(weight * came_back) / sum(weight) AS matched_good_return_rate,
    bad_return_rate - matched_good_return_rate AS effect,
    sqrt(bad_return_rate * (1 - bad_return_rate) / n_matched_bad
        + matched_good_return_rate * (1 - matched_good_return_rate) * sum(weight * weight) / pow(sum(weight), 2)
    ) AS standard_error,
    effect - 1.959964 * standard_error AS effect_low, effect + 1.959964 * standard_error AS effect_high
FROM weighted
