WITH centered AS (
    SELECT
        category,
        product_id,
        avg(price)::DOUBLE AS mean,
        ln(mean) - avg(ln(mean)) OVER product AS x,
        ln(count(*)) - avg(ln(count(*))) OVER product AS y
    FROM sold
    WHERE product_id IS NOT NULL AND month IS NOT NULL
    GROUP BY category, product_id, month
    WINDOW product AS (PARTITION BY product_id)
    QUALIFY count(DISTINCT mean::DECIMAL(38, 9)) OVER product > 1
)
SELECT
    category,
    count(DISTINCT product_id) AS products,
    count(*) AS cells,
    round(sum(x * y) / sum(x * x), 6) AS elasticity
FROM centered
GROUP BY category
