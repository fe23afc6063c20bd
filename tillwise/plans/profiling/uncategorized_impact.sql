WITH listed AS (
    SELECT product_category_name IS NULL AS unnamed, price
    FROM raw_products LEFT JOIN items USING (product_id)
)
SELECT
    count(*) AS total_products,
    count(*) FILTER (unnamed) AS no_category,
    round((100 * no_category / nullif(total_products, 0))::DECIMAL(38, 9), 2)::DOUBLE
        AS no_category_pct,
    round((avg(price) FILTER (unnamed))::DECIMAL(38, 9), 2)::DOUBLE AS avg_price_no_category,
    round((avg(price) FILTER (NOT unnamed))::DECIMAL(38, 9), 2)::DOUBLE AS avg_price_with_category,
    no_category AS total_items_no_category,
    round(sum(if(unnamed, price, 0)), 2)::DOUBLE AS revenue_no_category
FROM listed
