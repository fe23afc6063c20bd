SELECT
    count(*) AS total_items,
    min(price)::DOUBLE AS price_min,
    max(price)::DOUBLE AS price_max,
    avg(price)::DOUBLE AS price_mean,
    quantile_cont(price, 0.5)::DOUBLE AS price_median,
    stddev_samp(price) AS price_std,
    avg(freight_value)::DOUBLE AS freight_mean
FROM items
