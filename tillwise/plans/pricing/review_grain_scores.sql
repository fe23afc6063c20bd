SELECT
    review_score::INT AS review_score,
    count(*) AS reviews,
    100 * reviews / sum(reviews) OVER () AS share_pct,
    count(worth) AS reviews_with_items,
    avg(worth)::DOUBLE AS avg_order_value,
    avg(freight)::DOUBLE AS avg_order_freight
FROM (SELECT DISTINCT review_id, order_id, review_score FROM valid_reviews)
LEFT JOIN (
    SELECT order_id, sum(price) AS worth, sum(freight_value) AS freight FROM usable GROUP BY ALL
) USING (order_id)
WHERE review_id IS NOT NULL
GROUP BY review_score
