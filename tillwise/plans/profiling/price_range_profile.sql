SELECT
    count(*) AS total,
    min(price)::DOUBLE AS price_min,
    max(price)::DOUBLE AS price_max,
    round(avg(price)::DECIMAL(38, 9), 2)::DOUBLE AS price_avg,
    round(stddev_samp(price)::DECIMAL(38, 9), 2)::DOUBLE AS price_stddev,
    min(freight_value)::DOUBLE AS freight_min,
    max(freight_value)::DOUBLE AS freight_max,
    round(avg(freight_value)::DECIMAL(38, 9), 2)::DOUBLE AS freight_avg,
    count(*) FILTER (price <= 0) AS price_zero_negativo,
    count(*) FILTER (freight_value < 0) AS freight_negativo
FROM items
