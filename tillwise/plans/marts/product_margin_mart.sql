WITH costs AS (
    SELECT product_id, valid_from, arg_max(amount, entry_id) AS unit_cost
    FROM (
        SELECT *, try_cast(regexp_extract(unit_cost, '^[0-9]+(\.[0-9]+)?$') AS DECIMAL(32, 12)) AS amount
        FROM product_costs
    )
    WHERE amount > 0
    GROUP BY ALL
), costed AS (
    SELECT *, (
        SELECT arg_max(unit_cost, valid_from) FROM costs
        WHERE costs.product_id = sold.product_id AND valid_from <= purchased_at
    ) AS unit_cost
    FROM sold
    WHERE product_id IS NOT NULL
)
SELECT
    product_id,
    category,
    count(*) AS items,
    count(unit_cost) AS costed_items,
    coalesce(sum(price) FILTER (unit_cost > 0), 0)::DOUBLE AS revenue,
    coalesce(sum(unit_cost), 0)::DOUBLE AS cost,
    coalesce(sum(freight_value) FILTER (unit_cost > 0), 0)::DOUBLE AS freight,
    coalesce(sum(price - unit_cost - freight_value), 0)::DOUBLE AS profit,
    count(*) FILTER (price < unit_cost + freight_value) AS loss_items,
    100 * profit / nullif(revenue, 0) AS margin_pct
FROM costed
GROUP BY product_id, category
