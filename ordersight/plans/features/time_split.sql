-- uses: order_facts
-- No purchase lies between the interpolated 0.8 quantile and the first time at or above it.
WITH labelled AS (
    SELECT order_id, order_purchase_timestamp, bad_review FROM order_facts WHERE bad_review IS NOT NULL
), latest AS (
    SELECT order_purchase_timestamp AS purchased
    FROM labelled
    WHERE purchased IS NOT NULL
    QUALIFY 5 * (row_number() OVER (ORDER BY purchased) - 1) >= 4 * (count(*) OVER () - 1)
)
SELECT *, if(order_purchase_timestamp >= (SELECT min(purchased) FROM latest), 'test', 'train') AS split
FROM labelled
