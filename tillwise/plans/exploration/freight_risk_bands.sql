SELECT
    product_category_name,
    count(order_item_id) AS total_items,
    round(avg(price)::DECIMAL(38, 9), 2)::DOUBLE AS avg_price,
    round(avg(freight_value)::DECIMAL(38, 9), 2)::DOUBLE AS avg_freight,
    round((100 * avg(freight_value) / nullif(avg(price), 0))::DECIMAL(38, 9), 2)::DOUBLE
        AS freight_ratio_pct,
    if(freight_ratio_pct > 30, 'high', if(freight_ratio_pct > 20, 'medium', 'low')) AS risk_band,
    coalesce(freight_ratio_pct > 25, false) AS above_threshold
FROM items JOIN raw_products USING (product_id)
WHERE product_category_name IS NOT NULL
GROUP BY product_category_name
ORDER BY freight_ratio_pct DESC, product_category_name
LIMIT 15
