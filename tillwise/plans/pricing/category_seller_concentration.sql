WITH shares AS (
    SELECT
        category,
        seller_id,
        count(*) AS items,
        sum(price) AS earned,
        100 * earned::DOUBLE / sum(earned) OVER (PARTITION BY category) AS share,
        row_number() OVER (PARTITION BY category ORDER BY earned DESC, seller_id) = 1 AS leads
    FROM sold
    WHERE seller_id IS NOT NULL
    GROUP BY category, seller_id
)
SELECT
    category,
    count(*) AS sellers,
    sum(earned)::DOUBLE AS revenue,
    sum(share * share) AS hhi,
    max(seller_id) FILTER (leads) AS top_seller_id,
    max(share) AS top_share_pct,
    max(earned::DOUBLE / items) FILTER (leads) AS top_avg_price,
    sum(earned::DOUBLE) FILTER (NOT leads) / sum(items) FILTER (NOT leads) AS others_avg_price
FROM shares
GROUP BY category
