WITH leaders AS (
    SELECT
        seller_id,
        seller_city,
        seller_state,
        round(sum(price), 2) AS revenue,
        round(avg(price)::DECIMAL(38, 9), 2)::DECIMAL(18, 2) AS ticket,
        100 * sum(price)::DOUBLE / nullif(sum(sum(price)) OVER (), 0) AS share
    FROM raw_sellers LEFT JOIN items USING (seller_id)
    GROUP BY seller_id, seller_city, seller_state
    ORDER BY revenue DESC, seller_id, seller_city, seller_state
    LIMIT 8
)
SELECT
    seller_id,
    seller_city,
    seller_state,
    array_to_string([
        upper(run[1]) || lower(run[2:]) FOR run IN regexp_extract_all(seller_city, '\pL+|\PL+')
    ], '') || '/' || seller_state AS seller_label,
    revenue::DOUBLE AS total_revenue,
    ticket::DOUBLE AS avg_price,
    round(share::DECIMAL(38, 9), 2)::DOUBLE AS revenue_share_pct,
    (avg(ticket) OVER ())::DOUBLE AS mean_avg_price,
    coalesce(ticket * count(ticket) OVER () > sum(ticket) OVER (), false) AS above_mean
FROM leaders
