SELECT
    CASE
        WHEN frequency > 1 THEN if(r_score >= 3, 'loyal', 'lapsed_loyal')
        WHEN m_score >= 4 THEN if(r_score >= 3, 'big_spender', 'lapsed_big_spender')
        ELSE if(r_score >= 3, 'occasional', 'lapsed_occasional')
    END AS segment,
    count(*) AS people,
    100 * people / sum(people) OVER () AS people_pct,
    sum(spent)::DOUBLE AS revenue,
    100 * revenue / sum(revenue) OVER () AS revenue_pct,
    avg(recency_days) AS avg_recency_days,
    avg(frequency) AS avg_frequency,
    revenue / sum(frequency) AS avg_order_value
FROM scored_people
GROUP BY segment
