SELECT
    band_no,
    price_range,
    count(*) AS total,
    avg(review_score) AS avg_score,
    if(avg_score >= 4, 'good', if(avg_score >= 3.5, 'fair', 'poor')) AS satisfaction
FROM scored_items
JOIN (
    -- The price bands: number, label and limits.
    VALUES
        (1, 'R$0-50', 0, 50),
        (2, 'R$50-100', 50, 100),
        (3, 'R$100-200', 100, 200),
        (4, 'R$200-500', 200, 500),
        (5, 'R$500-1k', 500, 1000),
        (6, 'R$1k+', 1000, 10000)
) AS bands (band_no, price_range, above, up_to) ON price > above AND price <= up_to
GROUP BY band_no, price_range
