SELECT
    month,
    count(DISTINCT order_id) AS total_orders,
    count(*) AS total_items,
    sum(price)::DOUBLE AS total_revenue,
    avg(price)::DOUBLE AS avg_price
FROM sold
WHERE month IS NOT NULL
GROUP BY month
