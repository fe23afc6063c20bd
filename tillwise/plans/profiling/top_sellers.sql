SELECT
    seller_id,
    seller_city,
    seller_state,
    count(DISTINCT order_id) AS total_orders,
    count(order_item_id) AS total_items,
    round(sum(price), 2)::DOUBLE AS total_revenue,
    round(avg(price)::DECIMAL(38, 9), 2)::DOUBLE AS avg_price,
    round((100 * sum(price)::DOUBLE / nullif(sum(sum(price)) OVER (), 0))::DECIMAL(38, 9), 2)
        ::DOUBLE AS revenue_share_pct
FROM raw_sellers LEFT JOIN items USING (seller_id)
GROUP BY seller_id, seller_city, seller_state
ORDER BY total_revenue DESC, seller_id, seller_city, seller_state
LIMIT 20
