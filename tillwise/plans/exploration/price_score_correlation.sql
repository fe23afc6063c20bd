SELECT
    count(*) AS joined_rows,
    count(price) AS pairs,
    nullif(corr(price, review_score), 'NaN') AS correlation
FROM scored_items
