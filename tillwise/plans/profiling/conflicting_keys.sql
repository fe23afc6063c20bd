WITH keyed (table_name, key_1, key_2, fields) AS (
    SELECT 'customers', customer_id, NULL, [*COLUMNS(*)] FROM raw_customers
    UNION ALL SELECT 'orders', order_id, NULL, [*COLUMNS(*)] FROM raw_orders
    UNION ALL SELECT 'products', product_id, NULL, [*COLUMNS(*)] FROM raw_products
    UNION ALL SELECT 'sellers', seller_id, NULL, [*COLUMNS(*)] FROM raw_sellers
    UNION ALL SELECT 'order_reviews', review_id, NULL, [*COLUMNS(*)] FROM raw_order_reviews
    UNION ALL SELECT 'order_items', order_id, order_item_id, [*COLUMNS(*)]
    FROM raw_order_items WHERE order_item_id IS NOT NULL
    UNION ALL SELECT 'order_payments', order_id, payment_sequential, [*COLUMNS(*)]
    FROM raw_order_payments WHERE payment_sequential IS NOT NULL
),
repeated AS (
    SELECT table_name, key_1, key_2, count(*) AS row_count, list(DISTINCT fields) AS distinct_rows
    FROM keyed
    WHERE key_1 IS NOT NULL
    GROUP BY ALL
    HAVING count(*) > 1
)
SELECT
    table_name,
    key_1,
    key_2,
    row_count,
    len(distinct_rows) AS versions,
    array_to_string([
        name FOR name, i IN names
        IF list_bool_or([one[i] IS DISTINCT FROM distinct_rows[1][i] FOR one IN distinct_rows])
    ], ',') AS differing_columns
FROM repeated JOIN layouts USING (table_name)
