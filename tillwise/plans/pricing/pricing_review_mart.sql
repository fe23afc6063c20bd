WITH ratios AS (
    SELECT
        category,
        100 * sum(freight_value)::DOUBLE / sum(price) AS freight_ratio_pct,
        sum(freight_value) > 0.25 * sum(price) AS high_freight
    FROM sold
    GROUP BY category
)
SELECT
    product_id,
    category,
    count(*) AS items,
    sum(price)::DOUBLE AS revenue,
    avg(price)::DOUBLE AS avg_price,
    upper_fence::DOUBLE AS upper_fence,
    count(*) FILTER (price > upper_fence) AS overpriced_items,
    count(*) FILTER (
        price > upper_fence
        AND order_id IN (SELECT order_id FROM valid_reviews WHERE review_score = '1')
    ) AS overpriced_score1_items,
    freight_ratio_pct,
    high_freight,
    high_freight OR overpriced_items > 0 AS needs_review
FROM sold JOIN fences USING (category) JOIN ratios USING (category)
WHERE product_id IS NOT NULL
GROUP BY product_id, category, upper_fence, freight_ratio_pct, high_freight
