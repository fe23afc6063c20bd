SELECT
    grouping(month, category, seller_state)::INT AS rolled_up,
    month,
    category,
    seller_state,
    count(DISTINCT order_id) AS orders,
    count(*) AS items,
    sum(price)::DOUBLE AS revenue,
    sum(freight_value)::DOUBLE AS freight
FROM sold
LEFT JOIN (SELECT seller_id, max(seller_state) AS seller_state FROM raw_sellers GROUP BY ALL)
    USING (seller_id)
GROUP BY CUBE (month, category, seller_state)
HAVING count(*) > 0
