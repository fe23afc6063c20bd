SELECT
    payment_type,
    count(*) AS total,
    round((100 * total / sum(total) OVER ())::DECIMAL(38, 9), 2)::DOUBLE AS percentual,
    round(avg(payment_value)::DECIMAL(38, 9), 2)::DOUBLE AS avg_ticket,
    round(sum(payment_value), 2)::DOUBLE AS total_revenue,
    if(avg_ticket < 0, 'R$ -', 'R$ ') || format('{:t.}', round_even(abs(avg_ticket), 0)::BIGINT)
        AS ticket_label,
    if(total_revenue < 0, 'R$ -', 'R$ ')
        || format('{:.1f}M', round_even(abs(total_revenue) / 100000, 0) / 10) AS revenue_label
FROM payments
WHERE payment_type != 'not_defined'
GROUP BY payment_type
