SELECT
    payment_method,
    count(*) AS payments,
    count(*) FILTER (amount % 100 <> 0) AS affected_payments,
    sum(amount * 0.01)::DECIMAL(18, 2) AS exact_dollars,
    sum(trunc(amount * 0.01))::BIGINT AS whole_dollars,
    sum(amount % 100 * 0.01)::DECIMAL(18, 2) AS lost_dollars
FROM raw_payments
WHERE amount IS NOT NULL
GROUP BY payment_method
