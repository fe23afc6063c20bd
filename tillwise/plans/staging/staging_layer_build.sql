WITH judged (table_name, is_usable, in_scope, identity) AS (
    SELECT 'customers', customer_id IS NOT NULL, true, [customer_id] FROM raw_customers
    UNION ALL SELECT 'products', product_id IS NOT NULL, true, [product_id] FROM raw_products
    UNION ALL SELECT 'sellers', seller_id IS NOT NULL, true, [seller_id] FROM raw_sellers
    UNION ALL SELECT 'orders', order_id IS NOT NULL, order_status = 'delivered', [order_id]
    FROM raw_orders
    UNION ALL SELECT 'category_translation', product_category_name IS NOT NULL, true, [*COLUMNS(*)]
    FROM raw_category_translation
    UNION ALL SELECT
        'order_reviews', review_id IS NOT NULL AND review_score IN ('1', '2', '3', '4', '5'),
        true, [*COLUMNS(*)]
    FROM raw_order_reviews
    UNION ALL SELECT
        'order_items', order_id IS NOT NULL AND price > 0 AND freight_value >= 0,
        true, [*COLUMNS(* EXCLUDE (price, freight_value))]
    FROM items
    UNION ALL SELECT
        'order_payments', order_id IS NOT NULL AND payment_value IS NOT NULL,
        payment_type != 'not_defined', [*COLUMNS(* EXCLUDE (payment_value))]
    FROM payments
    UNION ALL SELECT
        'geolocation',
        geolocation_zip_code_prefix IS NOT NULL
            AND lat BETWEEN -33.75 AND 5.27 AND lng BETWEEN -73.98 AND -34.79,
        true, [*COLUMNS(* EXCLUDE (lat, lng))]
    FROM points
)
SELECT
    table_name,
    count(identity) AS rows_in,
    count(identity) FILTER (is_usable IS NOT TRUE) AS rejected,
    count(identity) FILTER (is_usable AND in_scope IS NOT TRUE) AS filtered,
    count(identity) FILTER (is_usable AND in_scope)
        - count(DISTINCT identity) FILTER (is_usable AND in_scope) AS repeated,
    count(DISTINCT identity) FILTER (is_usable AND in_scope) AS rows_out
FROM layouts LEFT JOIN judged USING (table_name)
GROUP BY table_name
