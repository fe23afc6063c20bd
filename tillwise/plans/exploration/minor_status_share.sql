SELECT
    order_status,
    count(*) AS total,
    round((100 * total / (SELECT count(*) FROM raw_orders))::DECIMAL(38, 9), 2)::DOUBLE
        AS percentual,
    round((100 * total / sum(total) OVER ())::DECIMAL(38, 9), 2)::DOUBLE AS slice_pct
FROM raw_orders
WHERE order_status IS NULL OR order_status NOT IN ('delivered', 'approved', 'created')
GROUP BY order_status
