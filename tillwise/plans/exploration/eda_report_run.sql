SELECT
    count(*) AS total_items,
    avg(price)::DOUBLE AS mean_price,
    quantile_cont(price, 0.5)::DOUBLE AS median_price,
    quantile_cont(price, 0.95)::DOUBLE AS price_p95,
    avg(freight_value)::DOUBLE AS mean_freight,
    (SELECT avg(if(order_status = 'delivered', 100, 0)) FROM raw_orders) AS delivered_pct,
    (
        SELECT payment_type FROM payments WHERE payment_type != 'not_defined'
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
    ) AS top_payment_type,
    (
        SELECT product_category_name FROM items JOIN raw_products USING (product_id)
        WHERE product_category_name IS NOT NULL AND price IS NOT NULL
        GROUP BY 1 ORDER BY sum(price) DESC, 1 LIMIT 1
    ) AS top_category,
    (SELECT nullif(corr(price, review_score), 'NaN') FROM scored_items) AS price_score_corr,
    (
        SELECT date_trunc('month', order_purchase_timestamp)::DATE AS month
        FROM items JOIN order_rows USING (order_id)
        WHERE order_status = 'delivered' AND month IS NOT NULL AND price IS NOT NULL
        GROUP BY 1 ORDER BY sum(price) DESC, 1 LIMIT 1
    ) AS peak_month
FROM items
