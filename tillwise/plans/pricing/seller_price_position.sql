SELECT
    product_id,
    seller_id,
    count(*) AS items,
    avg(price)::DOUBLE AS avg_price,
    count(*) OVER rivals AS sellers,
    min(avg_price) OVER rivals AS lowest_avg_price,
    avg_price / lowest_avg_price AS price_index,
    rank() OVER (rivals ORDER BY avg_price::DECIMAL(38, 9)) AS price_rank
FROM sold
WHERE product_id IS NOT NULL AND seller_id IS NOT NULL
GROUP BY product_id, seller_id
WINDOW rivals AS (PARTITION BY product_id)
QUALIFY sellers > 1
