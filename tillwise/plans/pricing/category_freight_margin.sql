SELECT
    category,
    count(*) AS items,
    sum(price)::DOUBLE AS revenue,
    sum(freight_value)::DOUBLE AS freight,
    sum(price - freight_value)::DOUBLE AS net_of_freight,
    100 * freight / revenue AS freight_ratio_pct,
    count(*) FILTER (freight_value > price) AS items_freight_over_price,
    sum(freight_value) > 0.25 * sum(price) AS flagged,
    sum(freight_value) > 0.3 * sum(price) AS adjust_price
FROM sold
GROUP BY category
