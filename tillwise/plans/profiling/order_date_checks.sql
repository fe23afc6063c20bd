SELECT
    min(order_purchase_timestamp) AS first_order,
    max(order_purchase_timestamp) AS last_order,
    count(*) FILTER (order_purchase_timestamp > '2025-01-01') AS future_dates,
    count(*) FILTER (order_delivered_customer_date < order_purchase_timestamp)
        AS delivered_before_purchase,
    count(*) FILTER (order_approved_at < order_purchase_timestamp) AS approved_before_purchase
FROM order_rows
