WITH fenced AS (
    SELECT
        *,
        coalesce(known_category, 'uncategorized') AS category,
        quantile_cont(price, [0.25, 0.75]) OVER (PARTITION BY category) AS q,
        q[1] - 1.5 * (q[2] - q[1]) AS lower_fence,
        q[2] + 1.5 * (q[2] - q[1]) AS upper_fence
    FROM items LEFT JOIN categories USING (product_id)
)
SELECT
    order_id,
    order_item_id,
    product_id,
    seller_id,
    category,
    COLUMNS(['price', 'lower_fence', 'upper_fence'])::DOUBLE,
    if(price > upper_fence, 'above', 'below') AS direction
FROM fenced
WHERE price NOT BETWEEN lower_fence AND upper_fence
