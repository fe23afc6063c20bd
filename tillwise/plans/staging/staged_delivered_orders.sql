SELECT DISTINCT ON (order_id) *
FROM order_rows
WHERE order_id IS NOT NULL AND order_status = 'delivered'
ORDER BY
    order_purchase_timestamp DESC, customer_id DESC, order_approved_at DESC,
    order_delivered_carrier_date DESC, order_delivered_customer_date DESC,
    order_estimated_delivery_date DESC
