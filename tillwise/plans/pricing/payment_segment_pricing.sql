WITH main_types AS (
    SELECT DISTINCT ON (order_id) order_id, payment_type
    FROM defined_payments
    GROUP BY order_id, payment_type
    ORDER BY sum(payment_value) DESC, payment_type
)
SELECT
    category,
    coalesce(payment_type, 'unknown') AS segment,
    count(DISTINCT order_id) AS orders,
    count(*) AS items,
    sum(price)::DOUBLE AS revenue,
    avg(price)::DOUBLE AS avg_price,
    quantile_cont(price, 0.5)::DOUBLE AS median_price,
    100 * revenue / sum(revenue) OVER (PARTITION BY category) AS revenue_share_pct
FROM sold LEFT JOIN main_types USING (order_id)
GROUP BY category, segment
