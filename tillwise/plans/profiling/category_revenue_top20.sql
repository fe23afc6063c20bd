SELECT
    product_category_name,
    count(DISTINCT order_id) AS total_orders,
    count(order_item_id) AS total_items,
    round(avg(price)::DECIMAL(38, 9), 2)::DOUBLE AS avg_price,
    round(min(price), 2)::DOUBLE AS min_price,
    round(max(price), 2)::DOUBLE AS max_price,
    round(sum(price), 2)::DOUBLE AS total_revenue,
    round(avg(freight_value)::DECIMAL(38, 9), 2)::DOUBLE AS avg_freight
FROM items LEFT JOIN raw_products USING (product_id)
GROUP BY ALL
ORDER BY total_revenue DESC, product_category_name
LIMIT 20
