WITH
loaded_items AS (
    SELECT
        fields[1] AS order_id,
        fields[3] AS product_id,
        try_cast(regexp_extract(fields[6], '^-?[0-9]+(\.[0-9]+)?$') AS DECIMAL(32, 12)) AS price,
        try_cast(regexp_extract(fields[7], '^-?[0-9]+(\.[0-9]+)?$') AS DECIMAL(32, 12)) AS freight
    FROM (SELECT DISTINCT fields FROM loaded WHERE table_name = 'order_items')
),
loaded_products AS (
    SELECT fields[1] AS product_id, max(fields[2]) AS known_category
    FROM loaded
    WHERE table_name = 'products'
    GROUP BY ALL
)
SELECT
    coalesce(known_category, 'uncategorized') AS category,
    count(DISTINCT order_id) AS total_orders,
    count(*) AS total_items,
    sum(price)::DOUBLE AS total_revenue,
    100 * sum(freight)::DOUBLE / sum(price) AS freight_ratio_pct
FROM loaded_items LEFT JOIN loaded_products USING (product_id)
WHERE price > 0 AND freight >= 0 AND order_id IN (
    SELECT fields[1] FROM loaded WHERE table_name = 'orders' AND fields[3] = 'delivered'
)
GROUP BY ALL
