WITH line AS (
    SELECT
        min(price) AS low,
        max(price) AS high,
        regr_slope(review_score, price) AS slope,
        regr_intercept(review_score, price) AS intercept
    FROM scored_items
    HAVING low < high
)
SELECT
    point,
    low + point * (high - low) / 99 AS price,
    slope * price + intercept AS fitted_score,
    slope,
    intercept
FROM (SELECT *, unnest(range(100))::INT AS point FROM line)
