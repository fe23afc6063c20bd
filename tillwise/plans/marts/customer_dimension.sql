WITH records AS (
    SELECT DISTINCT ON (customer_id) * FROM raw_customers
    WHERE customer_id IS NOT NULL
    ORDER BY ALL DESC
)
SELECT
    customer_unique_id,
    count(DISTINCT customer_id) AS customer_ids,
    count(DISTINCT order_id) AS orders,
    min(order_purchase_timestamp) AS first_purchase,
    max(order_purchase_timestamp) AS last_purchase,
    unnest(first(
        {zip_code_prefix: customer_zip_code_prefix, city: customer_city, state: customer_state}
        ORDER BY order_purchase_timestamp DESC, customer_id DESC
    ))
FROM records LEFT JOIN (SELECT * FROM order_rows WHERE order_id IS NOT NULL) USING (customer_id)
WHERE customer_unique_id IS NOT NULL
GROUP BY customer_unique_id
