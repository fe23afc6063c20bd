-- Definitions that every plain statement may use.
--
-- Amounts are decimals of 20 digits before the point and 12 after it. That bounds what these
-- statements can check, not the jobs: longer amounts are tested against results worked out by hand.
--
-- Where a statement rounds, it goes through DECIMAL(38, 9) first. That drops the binary noise of a
-- quotient, so that a true half rounds away from zero.
WITH
items AS (
    SELECT
        * REPLACE (
            try_cast(regexp_extract(price, '^-?[0-9]+(\.[0-9]+)?$') AS DECIMAL(32, 12)) AS price,
            try_cast(regexp_extract(freight_value, '^-?[0-9]+(\.[0-9]+)?$') AS DECIMAL(32, 12))
                AS freight_value
        ),
        price AS price_text,
        freight_value AS freight_text
    FROM raw_order_items
),
payments AS (
    SELECT
        * REPLACE (
            try_cast(regexp_extract(payment_value, '^-?[0-9]+(\.[0-9]+)?$') AS DECIMAL(32, 12))
                AS payment_value
        ),
        payment_value AS value_text
    FROM raw_order_payments
),
points AS (
    SELECT
        *,
        try_cast(regexp_extract(geolocation_lat, '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE) AS lat,
        try_cast(regexp_extract(geolocation_lng, '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE) AS lng
    FROM raw_geolocation
),
valid_points AS (
    SELECT DISTINCT * FROM points
    WHERE geolocation_zip_code_prefix IS NOT NULL
        AND lat BETWEEN -33.75 AND 5.27 AND lng BETWEEN -73.98 AND -34.79
),
order_rows AS (
    SELECT
        order_id,
        customer_id,
        order_status,
        try_strptime(
            regexp_extract(
                COLUMNS('_(timestamp|at|date)$'), '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$'
            ),
            '%Y-%m-%d %H:%M:%S'
        )
    FROM raw_orders
),

-- Every cell of the nine raw tables, and the list of their columns.
cells AS (
    SELECT table_name, unnest(map_keys(fields)) AS column_name, unnest(map_values(fields)) AS value
    FROM (
        SELECT table_name, row_json::MAP(VARCHAR, VARCHAR) AS fields
        FROM (
            SELECT 'customers', to_json(t) FROM raw_customers t
            UNION ALL SELECT 'geolocation', to_json(t) FROM raw_geolocation t
            UNION ALL SELECT 'order_items', to_json(t) FROM raw_order_items t
            UNION ALL SELECT 'order_payments', to_json(t) FROM raw_order_payments t
            UNION ALL SELECT 'order_reviews', to_json(t) FROM raw_order_reviews t
            UNION ALL SELECT 'orders', to_json(t) FROM raw_orders t
            UNION ALL SELECT 'products', to_json(t) FROM raw_products t
            UNION ALL SELECT 'sellers', to_json(t) FROM raw_sellers t
            UNION ALL SELECT 'category_translation', to_json(t) FROM raw_category_translation t
        ) AS all_rows (table_name, row_json)
    )
),
layouts AS (
    SELECT substr(table_name, 5) AS table_name, list(column_name ORDER BY ordinal_position) AS names
    FROM information_schema.columns
    WHERE starts_with(table_name, 'raw_')
    GROUP BY ALL
),
raw_columns AS (SELECT table_name, unnest(names) AS column_name FROM layouts),

-- One row per child row that has no parent.
orphans (relation, missing_key) AS (
    SELECT 'order_items -> orders', order_id
    FROM raw_order_items ANTI JOIN raw_orders USING (order_id)
    UNION ALL SELECT 'order_items -> products', product_id
    FROM raw_order_items ANTI JOIN raw_products USING (product_id)
    UNION ALL SELECT 'order_items -> sellers', seller_id
    FROM raw_order_items ANTI JOIN raw_sellers USING (seller_id)
    UNION ALL SELECT 'order_payments -> orders', order_id
    FROM raw_order_payments ANTI JOIN raw_orders USING (order_id)
    UNION ALL SELECT 'order_reviews -> orders', order_id
    FROM raw_order_reviews ANTI JOIN raw_orders USING (order_id)
    UNION ALL SELECT 'orders -> customers', customer_id
    FROM raw_orders ANTI JOIN raw_customers USING (customer_id)
),

-- The exploration works on the raw rows as they are.
trimmed_items AS (
    SELECT *, (SELECT quantile_cont(price, 0.95) FROM items) AS price_p95
    FROM items
    WHERE price <= price_p95
),
scored_items AS (
    SELECT
        price::DOUBLE AS price,
        try_cast(review_score AS DOUBLE) AS review_score,
        product_category_name,
        freight_value::DOUBLE AS freight_value
    FROM items JOIN raw_order_reviews r USING (order_id) JOIN raw_products USING (product_id)
    WHERE regexp_full_match(r.review_score, '-?[0-9]+(\.[0-9]+)?')
        AND product_category_name IS NOT NULL
),

-- The marts and the pricing analysis work on what was sold and delivered.
delivered AS (
    SELECT
        order_id,
        max(order_purchase_timestamp) AS purchased_at,
        date_trunc('month', purchased_at)::DATE AS month,
        first(customer_id ORDER BY order_purchase_timestamp DESC, customer_id DESC) AS customer_id,
        max(customer_id) AS greatest_customer_id
    FROM order_rows
    WHERE order_status = 'delivered' AND order_id IS NOT NULL
    GROUP BY order_id
),
categories AS (
    SELECT product_id, max(product_category_name) AS known_category
    FROM raw_products
    GROUP BY product_id
),
usable AS (SELECT DISTINCT * FROM items WHERE price > 0 AND freight_value >= 0),
sold AS (
    SELECT *, coalesce(known_category, 'uncategorized') AS category
    FROM usable JOIN delivered USING (order_id) LEFT JOIN categories USING (product_id)
),
fences AS (
    SELECT
        category,
        quantile_cont(price, 0.25) AS q1,
        quantile_cont(price, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS lower_fence,
        q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM sold
    GROUP BY category
),
scored_people AS (
    SELECT
        customer_unique_id,
        (DATE '2025-01-01' - max(purchased_at)::DATE)::INT AS recency_days,
        count(DISTINCT order_id) AS frequency,
        sum(price) AS spent,
        1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS r_score,
        1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER () AS f_score,
        1 + 5 * (rank() OVER (ORDER BY spent) - 1) // count(*) OVER () AS m_score
    FROM sold
    JOIN (
        SELECT customer_id, max(customer_unique_id) AS customer_unique_id
        FROM raw_customers
        GROUP BY customer_id
    ) USING (customer_id)
    WHERE customer_unique_id IS NOT NULL AND purchased_at < '2025-01-01'
    GROUP BY customer_unique_id
),
valid_reviews AS (
    SELECT DISTINCT * FROM raw_order_reviews WHERE review_score IN ('1', '2', '3', '4', '5')
),
defined_payments AS (
    SELECT DISTINCT * FROM payments
    WHERE order_id IS NOT NULL AND payment_value IS NOT NULL AND payment_type != 'not_defined'
),

-- Staged files, each with its records as lists of values.
file_texts AS (
    SELECT
        * EXCLUDE (content),
        regexp_replace(content, '^\x{FEFF}', '') AS body,
        body || if(body = '' OR ends_with(body, chr(10)), '', chr(10)) AS text
    FROM stage_files
),
split_files AS (
    SELECT
        * EXCLUDE (body, text),
        regexp_full_match(text, '(("([^"]|"")*"|[^",\n]*)(,|\r?\n))*') AS quoting_ok,
        [
            [
                if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), nullif(field, ''))
                FOR field IN regexp_extract_all(line, '("(?:[^"]|"")*"|[^",\n]*?)(?:,|\r?\n)', 1)
            ]
            FOR line IN regexp_extract_all(text, '(?:"[^"]*"|[^"\n])*\n')
        ] AS lines
    FROM file_texts
),
files AS (
    SELECT
        *,
        [len(fields) != len(names) FOR fields IN lines[2:]] AS misfits,
        quoting_ok AND NOT list_contains(misfits, true) AS loadable
    FROM split_files JOIN layouts ON table_name = target_table
),
loaded AS (SELECT file_name, table_name, unnest(lines[2:]) AS fields FROM files WHERE loadable)
