WITH texts AS (
    SELECT order_id, [order_approved_at, order_delivered_carrier_date] AS raw FROM market_orders
), parsed AS (
    SELECT order_id, raw, [
        CASE
            WHEN regexp_full_match(text, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9] *')
                AND trim(text) NOT LIKE '0000%'
            THEN try_cast(trim(text) AS TIMESTAMP)
        END
        FOR text IN raw
    ] AS times
    FROM texts
)
SELECT order_id, times[1] AS order_approved_at, times[2] AS order_delivered_carrier_date,
    (list_count(raw) - list_count(times))::INTEGER AS n_unreadable
FROM parsed
