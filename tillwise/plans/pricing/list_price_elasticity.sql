WITH listed AS (
    SELECT product_id, date_trunc('month', valid_from)::DATE AS month,
        ln(arg_max(price, entry_id)) AS log_price
    FROM (
        SELECT *, try_cast(regexp_extract(list_price, '^[0-9]+(\.[0-9]+)?$') AS DOUBLE) AS price
        FROM list_prices
    )
    WHERE product_id IS NOT NULL AND price > 0
    GROUP BY ALL
), months AS (
    SELECT
        product_id,
        month,
        coalesce(known_category, 'uncategorized') AS category,
        coalesce(units, 0) AS units,
        log_price - avg(log_price) OVER (PARTITION BY product_id) AS own
    FROM listed
    LEFT JOIN categories USING (product_id)
    LEFT JOIN (SELECT product_id, month, count(*) AS units FROM sold GROUP BY ALL)
        USING (product_id, month)
), compared AS (
    SELECT *, round(own - avg(own) OVER market, 10) AS gap, avg(units) OVER market AS demand
    FROM months
    WINDOW market AS (PARTITION BY category, month)
), responses AS (
    SELECT
        category,
        sum(units) AS sold_units,
        sum(demand * gap) / sum(demand) AS expected,
        sum(units * gap) - sold_units * expected AS score,
        sold_units * (sum(demand * gap * gap) / sum(demand) - expected * expected) AS information
    FROM compared
    GROUP BY category, product_id
    HAVING sold_units > 0
)
SELECT
    category,
    count(*) AS products,
    sum(sold_units)::BIGINT AS items,
    round(sum(score) / nullif(round(sum(information), 10), 0), 4) AS elasticity,
    round(1 / sqrt(nullif(round(sum(information), 10), 0)), 4) AS standard_error
FROM responses
GROUP BY category
