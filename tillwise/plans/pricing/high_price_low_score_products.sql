WITH judged AS (
    SELECT *, price > upper_fence
        AND order_id IN (SELECT order_id FROM valid_reviews WHERE review_score = '1') AS flagged
    FROM sold JOIN fences USING (category)
)
SELECT
    product_id,
    category,
    upper_fence::DOUBLE AS upper_fence,
    count(*) AS sold_items,
    count(*) FILTER (flagged) AS flagged_items,
    count(DISTINCT order_id) FILTER (flagged) AS flagged_orders,
    max(price::DOUBLE) FILTER (flagged) AS max_flagged_price
FROM judged
WHERE product_id IS NOT NULL
GROUP BY ALL
HAVING flagged_items > 0
