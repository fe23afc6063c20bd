SELECT
    order_id,
    order_item_id,
    price::DOUBLE AS price,
    freight_value::DOUBLE AS freight_value,
    price_p95::DOUBLE AS price_p95
FROM trimmed_items
