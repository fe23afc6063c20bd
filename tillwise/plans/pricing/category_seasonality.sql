WITH
dated AS (
    SELECT category, month(purchased_at)::INT AS month_of_year, price
    FROM sold
    WHERE purchased_at IS NOT NULL
),
grid AS (SELECT DISTINCT category, unnest(generate_series(1, 12))::INT AS month_of_year FROM dated)
SELECT
    category,
    month_of_year,
    count(price) AS items,
    coalesce(sum(price), 0)::DOUBLE AS revenue,
    avg(price)::DOUBLE AS avg_price,
    revenue / avg(revenue) OVER (PARTITION BY category) AS season_index,
    row_number() OVER (PARTITION BY category ORDER BY sum(price) DESC, month_of_year) = 1 AS is_peak
FROM grid LEFT JOIN dated USING (category, month_of_year)
GROUP BY category, month_of_year
