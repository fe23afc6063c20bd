WITH newest AS (
    SELECT DISTINCT ON (order_id) order_status
    FROM order_updates
    WHERE order_id IS NOT NULL
    ORDER BY
        exported_at DESC, order_estimated_delivery_date DESC, order_delivered_customer_date DESC,
        order_delivered_carrier_date DESC, order_approved_at DESC, order_purchase_timestamp DESC,
        order_status DESC
)
SELECT
    order_status,
    count(*) AS total,
    round((100 * total / sum(total) OVER ())::DECIMAL(38, 9), 2)::DOUBLE AS percentual
FROM newest
GROUP BY order_status
