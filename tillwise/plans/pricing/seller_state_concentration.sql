SELECT
    seller_state,
    count(DISTINCT seller_id) AS sellers,
    count(*) AS items,
    sum(price)::DOUBLE AS revenue,
    100 * revenue / sum(revenue) OVER () AS revenue_share_pct,
    avg(price)::DOUBLE AS avg_price,
    100 * sum(freight_value) / revenue AS freight_ratio_pct
FROM sold
LEFT JOIN (SELECT seller_id, max(seller_state) AS seller_state FROM raw_sellers GROUP BY ALL)
    USING (seller_id)
WHERE seller_id IS NOT NULL
GROUP BY seller_state
