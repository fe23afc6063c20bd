WITH compared AS (
    SELECT *, quantile_cont(price, 0.5) OVER product AS usual, count(*) OVER product AS items
    FROM sold
    WHERE product_id IS NOT NULL
    WINDOW product AS (PARTITION BY product_id)
)
SELECT
    order_id,
    order_item_id,
    product_id,
    seller_id,
    price::DOUBLE AS price,
    usual::DOUBLE AS median_price,
    price::DOUBLE / usual AS price_factor,
    if(price > usual, 'above', 'below') AS direction,
    items AS product_items
FROM compared
WHERE greatest(price, usual) >= 5 * least(price, usual)
