WITH replies AS (
    SELECT call_id, batch_id, CASE WHEN json_valid(reply) THEN reply END AS body FROM classifier_calls
), elements AS (
    SELECT call_id, unnest(results) AS element, generate_subscripts(results, 1) AS place
    FROM (SELECT call_id, json_extract(body, '$.results[*]') AS results FROM replies)
), answers AS (
    SELECT call_id, place, element ->> '$.order_id' AS order_id, element ->> '$.category_id' AS category,
        json_type(element, '$.order_id') = 'VARCHAR' AND if(
            json_type(element, '$.category_id') = 'VARCHAR',
            regexp_full_match(category, '[0-9]+'),
            regexp_full_match(category, '-?[0-9]+') OR try_cast(category AS DOUBLE) = try_cast(category AS BIGINT)
        ) AS is_valid
    FROM elements
), deciding AS (
    SELECT batch_id, min(call_id) AS call_id
    FROM replies
    WHERE json_type(body, '$.results') = 'ARRAY'
        AND call_id NOT IN (SELECT call_id FROM answers WHERE is_valid IS NOT TRUE)
    GROUP BY batch_id
), verdicts AS (
    SELECT batch_id, order_id, try_cast(category AS BIGINT) AS answer,
        CASE WHEN call_id IS NULL THEN 'failed' WHEN place IS NULL THEN 'missing'
            WHEN answer BETWEEN 1 AND 8 THEN 'ok' ELSE 'out_of_range' END AS verdict
    FROM (SELECT DISTINCT batch_id, unnest(order_ids) AS order_id FROM classifier_calls)
    LEFT JOIN deciding USING (batch_id)
    LEFT JOIN answers USING (call_id, order_id)
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY batch_id, order_id ORDER BY place DESC) = 1
)
SELECT batch_id, order_id, if(verdict = 'ok', answer, 0) AS category_id, verdict FROM verdicts
