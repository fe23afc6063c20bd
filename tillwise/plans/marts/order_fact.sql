SELECT
    order_id,
    purchased_at,
    coalesce(COLUMNS(['items', 'item_total', 'freight_total', 'payments', 'paid_total']), 0),
    coalesce(reviews, 0) AS reviews,
    avg_score
FROM delivered
LEFT JOIN (
    SELECT
        order_id,
        count(*) AS items,
        sum(price)::DOUBLE AS item_total,
        sum(freight_value)::DOUBLE AS freight_total
    FROM usable
    GROUP BY ALL
) USING (order_id)
LEFT JOIN (
    SELECT order_id, count(*) AS payments, sum(payment_value)::DOUBLE AS paid_total
    FROM defined_payments
    GROUP BY ALL
) USING (order_id)
LEFT JOIN (
    SELECT order_id, count(*) AS reviews, avg(review_score::INT) AS avg_score
    FROM valid_reviews
    WHERE review_id IS NOT NULL
    GROUP BY ALL
) USING (order_id)
