SELECT
    category,
    coalesce(product_category_name_english, category) AS category_english,
    count(*) AS items,
    count(DISTINCT product_id) AS products,
    min(price)::DOUBLE AS min_price,
    max(price)::DOUBLE AS max_price,
    avg(price)::DOUBLE AS avg_price,
    stddev_samp(price) AS stddev_price,
    quantile_cont(price, 0.25)::DOUBLE AS q1,
    quantile_cont(price, 0.5)::DOUBLE AS median,
    quantile_cont(price, 0.75)::DOUBLE AS q3
FROM sold LEFT JOIN raw_category_translation ON product_category_name = category
GROUP BY ALL
