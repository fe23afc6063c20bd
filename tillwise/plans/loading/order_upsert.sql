SELECT
    *,
    CASE
        WHEN exported_at IS NULL THEN 'unchanged'
        WHEN order_id IN (SELECT order_id FROM raw_orders) THEN 'updated'
        ELSE 'inserted'
    END AS change
FROM (SELECT * FROM raw_orders UNION ALL BY NAME SELECT * FROM order_updates)
WHERE order_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY order_id
    ORDER BY
        exported_at DESC, order_estimated_delivery_date DESC, order_delivered_customer_date DESC,
        order_delivered_carrier_date DESC, order_approved_at DESC, order_purchase_timestamp DESC,
        order_status DESC, customer_id DESC
)
