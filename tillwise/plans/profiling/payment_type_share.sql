SELECT
    payment_type,
    count(*) AS total,
    round((100 * total / (SELECT count(*) FROM payments))::DECIMAL(38, 9), 2)::DOUBLE AS percentual,
    round(avg(payment_value)::DECIMAL(38, 9), 2)::DOUBLE AS avg_payment_value,
    round(sum(payment_value), 2)::DOUBLE AS total_revenue
FROM payments
GROUP BY payment_type
