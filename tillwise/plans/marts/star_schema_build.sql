SELECT
    order_id,
    order_item_id,
    product_id,
    seller_id,
    purchased_at::DATE AS purchase_date,
    customer_unique_id,
    customer_state,
    seller_state,
    category,
    coalesce(product_category_name_english, category) AS category_english,
    price::DOUBLE AS price,
    freight_value::DOUBLE AS freight_value
FROM sold
LEFT JOIN (SELECT DISTINCT ON (customer_id) * FROM raw_customers ORDER BY ALL DESC)
    USING (customer_id)
LEFT JOIN (SELECT DISTINCT ON (seller_id) * FROM raw_sellers ORDER BY ALL DESC) USING (seller_id)
LEFT JOIN raw_category_translation ON product_category_name = category
