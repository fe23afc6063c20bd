WITH chosen AS (
    SELECT *
    FROM order_rows
    WHERE order_status = 'delivered' AND order_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY order_id
        ORDER BY
            order_purchase_timestamp DESC, customer_id DESC, order_approved_at DESC,
            order_delivered_carrier_date DESC, order_delivered_customer_date DESC,
            order_estimated_delivery_date DESC
    )
), timed AS (
    SELECT
        date_trunc('month', order_purchase_timestamp)::DATE AS month,
        (SELECT max(customer_state) FROM raw_customers c WHERE c.customer_id = chosen.customer_id)
            AS customer_state,
        (SELECT avg(review_score::INT) FROM valid_reviews r WHERE r.order_id = chosen.order_id)
            AS score,
        order_delivered_customer_date::DATE - order_purchase_timestamp::DATE AS days,
        order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE AS late
    FROM chosen
    WHERE order_delivered_customer_date >= order_purchase_timestamp
        AND order_estimated_delivery_date IS NOT NULL
)
SELECT
    month,
    customer_state,
    count(*) AS orders,
    count(*) FILTER (late) AS late_orders,
    quantile_cont(days, 0.5) AS median_days,
    quantile_cont(days, 0.95) AS p95_days,
    avg(score) FILTER (NOT late) AS on_time_score,
    avg(score) FILTER (late) AS late_score
FROM timed
GROUP BY ALL
