SELECT
    order_purchase_timestamp::DATE AS purchase_date,
    count(*) AS total,
    count(*) FILTER (order_id IS NULL OR customer_id IS NULL) AS missing_ids,
    count(*) FILTER (order_status = 'delivered' AND order_delivered_customer_date IS NULL)
        AS missing_delivery_date,
    count(*) FILTER (order_purchase_timestamp > '2025-01-01') AS future_dates,
    count(*) FILTER (order_delivered_customer_date < order_purchase_timestamp)
        AS delivered_before_purchase,
    count(*) FILTER (order_approved_at < order_purchase_timestamp) AS approved_before_purchase
FROM order_rows
GROUP BY ALL
