WITH scored AS (
    SELECT *, (1e6::INT * freight_value)::DOUBLE / (1e6::INT * price)::DOUBLE AS freight_ratio
    FROM sold
    JOIN (SELECT order_id, avg(review_score::INT) AS score FROM valid_reviews GROUP BY ALL)
        USING (order_id)
)
SELECT
    category,
    count(*) AS items,
    avg(score) AS avg_score,
    round(nullif(corr(score, price), 'NaN'), 6) AS price_corr,
    round(nullif(corr(score, freight_value), 'NaN'), 6) AS freight_corr,
    round(nullif(corr(score, freight_ratio), 'NaN'), 6) AS freight_ratio_corr
FROM scored
GROUP BY category
