SELECT
    product_category_name,
    count(order_item_id) AS total_items,
    round(avg(price)::DECIMAL(38, 9), 2)::DOUBLE AS avg_price,
    round(avg(freight_value)::DECIMAL(38, 9), 2)::DOUBLE AS avg_freight,
    round((100 * avg(freight_value) / nullif(avg(price), 0))::DECIMAL(38, 9), 2)::DOUBLE
        AS freight_price_ratio_pct
FROM items LEFT JOIN raw_products USING (product_id)
GROUP BY ALL
ORDER BY freight_price_ratio_pct DESC, product_category_name
LIMIT 20
