SELECT
    order_id,
    owed::DOUBLE AS due,
    received::DOUBLE AS paid,
    (received - owed)::DOUBLE AS difference,
    CASE
        WHEN owed IS NULL THEN 'no_items'
        WHEN received IS NULL THEN 'no_payment'
        WHEN received - owed > 0.01 THEN 'overpaid'
        WHEN received - owed < -0.01 THEN 'underpaid'
    END AS issue
FROM (
    SELECT order_id, sum(coalesce(price, 0) + coalesce(freight_value, 0)) AS owed
    FROM (SELECT DISTINCT * FROM items)
    GROUP BY ALL
)
FULL JOIN (
    SELECT order_id, sum(coalesce(payment_value, 0)) AS received
    FROM (SELECT DISTINCT * FROM payments)
    GROUP BY ALL
) USING (order_id)
WHERE order_id IS NOT NULL AND issue IS NOT NULL
