WITH latest AS (
    SELECT *
    FROM (SELECT * FROM raw_orders UNION ALL BY NAME SELECT * FROM order_updates)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY order_id
        ORDER BY
            exported_at DESC, order_estimated_delivery_date DESC, order_delivered_customer_date DESC,
            order_delivered_carrier_date DESC, order_approved_at DESC, order_purchase_timestamp DESC,
            order_status DESC, customer_id DESC
    )
)
SELECT
    date_trunc('month', try_strptime(
        regexp_extract(order_purchase_timestamp, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$'),
        '%Y-%m-%d %H:%M:%S'
    ))::DATE AS month,
    coalesce(known_category, 'uncategorized') AS category,
    count(DISTINCT order_id) AS orders,
    count(*) AS items,
    sum(price)::DOUBLE AS revenue,
    sum(freight_value)::DOUBLE AS freight
FROM usable JOIN latest USING (order_id) LEFT JOIN categories USING (product_id)
WHERE order_status = 'delivered'
GROUP BY ALL
