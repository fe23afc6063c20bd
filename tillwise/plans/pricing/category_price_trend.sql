WITH
overall AS (
    SELECT category, month, count(*) AS items, avg(price)::DOUBLE AS mean
    FROM sold
    WHERE month IS NOT NULL
    GROUP BY ALL
),
by_product AS (
    SELECT category, product_id, month, avg(price)::DOUBLE AS mean FROM sold GROUP BY ALL
),
matched AS (
    SELECT now.category, now.month, count(*) AS products, geomean(now.mean / past.mean) AS ratio
    FROM by_product now
    JOIN by_product past
        ON past.product_id = now.product_id AND past.month = now.month - INTERVAL 1 MONTH
    GROUP BY ALL
)
SELECT
    now.category,
    now.month,
    now.items,
    now.mean AS avg_price,
    now.mean / past.mean AS price_ratio,
    coalesce(products, 0) AS matched_products,
    ratio AS like_for_like_ratio
FROM overall now
LEFT JOIN matched USING (category, month)
LEFT JOIN overall past ON past.category = now.category AND past.month = now.month - INTERVAL 1 MONTH
