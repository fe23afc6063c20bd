WITH bounded AS (
    SELECT
        *,
        avg(price) OVER category - 2 * stddev_samp(price) OVER category AS low,
        avg(price) OVER category + 2 * stddev_samp(price) OVER category AS high
    FROM items LEFT JOIN raw_products USING (product_id)
    WINDOW category AS (PARTITION BY product_category_name)
)
SELECT
    product_category_name,
    count(order_item_id) AS total_items,
    round(avg(price)::DECIMAL(38, 9), 2)::DOUBLE AS avg_price,
    round(stddev_samp(price)::DECIMAL(38, 9), 2)::DOUBLE AS stddev_price,
    round(min(price), 2)::DOUBLE AS min_price,
    round(max(price), 2)::DOUBLE AS max_price,
    round(max(low)::DECIMAL(38, 9), 2)::DOUBLE AS lower_bound,
    round(max(high)::DECIMAL(38, 9), 2)::DOUBLE AS upper_bound,
    count(*) FILTER (price > high::DECIMAL(30, 9)) AS outliers_above,
    count(*) FILTER (price < low::DECIMAL(30, 9)) AS outliers_below
FROM bounded
GROUP BY ALL
ORDER BY outliers_above DESC, product_category_name
LIMIT 20
