SELECT
    product_category_name,
    count(DISTINCT order_id) AS total_orders,
    count(order_item_id) AS total_items,
    round(avg(price)::DECIMAL(38, 9), 2)::DOUBLE AS avg_price,
    round(sum(price), 2)::DOUBLE AS total_revenue
FROM items JOIN raw_products USING (product_id)
WHERE product_category_name IS NOT NULL
GROUP BY ALL
ORDER BY total_revenue DESC, product_category_name
LIMIT 15
