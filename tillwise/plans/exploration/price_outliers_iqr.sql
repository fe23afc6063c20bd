WITH fenced AS (
    SELECT
        product_category_name,
        price,
        quantile_cont(price, [0.25, 0.75]) OVER (PARTITION BY product_category_name) AS q,
        q[1] - 1.5 * (q[2] - q[1]) AS low,
        q[2] + 1.5 * (q[2] - q[1]) AS high
    FROM items JOIN raw_products USING (product_id)
    WHERE product_category_name IS NOT NULL
)
SELECT
    product_category_name,
    count(*) AS total_items,
    round(avg(price)::DECIMAL(38, 9), 2)::DOUBLE AS avg_price,
    round(min(price), 2)::DOUBLE AS min_price,
    round(max(price), 2)::DOUBLE AS max_price,
    round(max(q[1]), 2)::DOUBLE AS q1,
    round(max(q[2]), 2)::DOUBLE AS q3,
    round(max(q[2] - q[1]), 2)::DOUBLE AS iqr,
    round(max(low), 2)::DOUBLE AS lower_bound,
    round(max(high), 2)::DOUBLE AS upper_bound,
    count(*) FILTER (price > high) AS outliers_above,
    count(*) FILTER (price < low) AS outliers_below
FROM fenced
GROUP BY ALL
ORDER BY outliers_above DESC, product_category_name
LIMIT 15
