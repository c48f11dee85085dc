-- uses: feature_table
WITH orders AS (
    SELECT if(split = 'train', 'train', strftime(order_purchase_timestamp, '%Y-%m')) AS period,
        COLUMNS(* EXCLUDE (
            order_id, order_purchase_timestamp, customer_unique_id, split, bad_review, purchase_month, purchase_season
        ))::VARCHAR
    FROM feature_table
),
cells AS (
    SELECT period, feature, feature IN ('primary_category', 'primary_payment_type', 'customer_state') AS is_text,
        if(is_text, value, NULL) AS text,
        if(is_text, NULL, nullif(round(try_cast(value AS DOUBLE), 6), 'NaN')) AS number
    FROM orders UNPIVOT INCLUDE NULLS (value FOR feature IN (* EXCLUDE (period)))
),
sizes AS (
    SELECT period, feature, count(*) AS n_orders, count(text) + count(number) AS n_known FROM cells GROUP BY ALL
),
differences AS (
    SELECT own.period, feature, is_text, text, number,
        count(*) FILTER (cells.period <> 'train') / own.n_known
            - count(*) FILTER (cells.period = 'train') / train.n_known AS difference
    FROM sizes own JOIN sizes train USING (feature) JOIN cells USING (feature)
    WHERE own.period <> 'train' AND train.period = 'train' AND cells.period IN (own.period, 'train')
        AND own.n_known > 0 AND train.n_known > 0 AND (text IS NOT NULL OR number IS NOT NULL)
    GROUP BY own.period, feature, is_text, text, number, own.n_known, train.n_known
),
distances AS (
    SELECT period, feature, if(is_text, sum(abs(difference)) / 2, max(abs(so_far))) AS drift
    FROM (SELECT *, sum(difference) OVER (PARTITION BY period, feature ORDER BY number) AS so_far FROM differences)
    GROUP BY period, feature, is_text
)
SELECT period AS test_month, feature, n_orders, 1 - n_known / n_orders AS null_share,
    (SELECT 1 - n_known / n_orders FROM sizes WHERE period = 'train' AND feature = own.feature) AS train_null_share,
    drift
FROM sizes own LEFT JOIN distances USING (period, feature)
WHERE period <> 'train'
