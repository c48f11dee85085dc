SELECT order_id,
    coalesce(sum(payment_value) FILTER (NOT isnan(payment_value)), 0) AS total_payment_value,
    max(payment_installments) AS max_installments,
    count(DISTINCT payment_type) AS n_payment_methods,
    first(payment_type ORDER BY votes DESC, payment_type) FILTER (payment_type IS NOT NULL) AS primary_payment_type
FROM (SELECT *, count(*) OVER (PARTITION BY order_id, payment_type) AS votes FROM order_payments)
GROUP BY order_id
