SELECT
    order_status,
    count(*) AS total,
    round((100 * total / (SELECT count(*) FROM raw_orders))::DECIMAL(38, 9), 2)::DOUBLE
        AS percentual,
    order_status IS NOT DISTINCT FROM 'delivered' AS is_delivered
FROM raw_orders
GROUP BY order_status
