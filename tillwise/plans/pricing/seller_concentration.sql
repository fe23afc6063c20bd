SELECT
    seller_id,
    count(*) AS items,
    sum(price)::DOUBLE AS revenue,
    avg(price)::DOUBLE AS avg_price,
    row_number() OVER ranking AS revenue_rank,
    100 * revenue / sum(revenue) OVER () AS share_pct,
    100 * sum(revenue) OVER ranking / sum(revenue) OVER () AS cumulative_share_pct
FROM sold
WHERE seller_id IS NOT NULL
GROUP BY seller_id
WINDOW ranking AS (ORDER BY sum(price) DESC, seller_id)
