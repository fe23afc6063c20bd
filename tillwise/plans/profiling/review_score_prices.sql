SELECT
    review_score,
    count(*) AS total,
    round((100 * total / sum(total) OVER ())::DECIMAL(38, 9), 2)::DOUBLE AS percentual,
    round(avg(price)::DECIMAL(38, 9), 2)::DOUBLE AS avg_price,
    round(avg(freight_value)::DECIMAL(38, 9), 2)::DOUBLE AS avg_freight
FROM raw_order_reviews LEFT JOIN items USING (order_id)
GROUP BY review_score
