WITH
by_type AS (
    SELECT order_id, payment_type, greatest(sum(payment_value), 0)::DOUBLE AS paid
    FROM defined_payments
    GROUP BY ALL
),
vouchers AS (
    SELECT order_id, paid / sum(paid) OVER (PARTITION BY order_id) AS share
    FROM by_type
    QUALIFY payment_type = 'voucher' AND paid > 0
)
SELECT
    category,
    count(*) AS items,
    count(share) AS voucher_items,
    sum(price)::DOUBLE AS revenue,
    coalesce(sum(price * share), 0) AS voucher_revenue,
    100 * voucher_revenue / revenue AS voucher_revenue_pct,
    avg(price::DOUBLE) FILTER (share IS NOT NULL) AS avg_price_with_voucher,
    avg(price::DOUBLE) FILTER (share IS NULL) AS avg_price_without_voucher
FROM sold LEFT JOIN vouchers USING (order_id)
GROUP BY category
