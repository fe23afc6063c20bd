SELECT
    order_id,
    try_cast(regexp_extract(order_item_id, '^[0-9]{1,9}$') AS INT) AS order_item_id,
    product_id,
    seller_id,
    try_strptime(
        regexp_extract(shipping_limit_date, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$'), '%Y-%m-%d %H:%M:%S'
    ) AS shipping_limit_date,
    price::DOUBLE AS price,
    freight_value::DOUBLE AS freight_value,
    CASE
        WHEN order_id IS NULL THEN 'no_order_id'
        WHEN price IS NULL OR price <= 0 THEN 'bad_price'
        WHEN freight_value IS NULL OR freight_value < 0 THEN 'bad_freight'
    END AS reject_reason
FROM (SELECT DISTINCT * FROM items)
