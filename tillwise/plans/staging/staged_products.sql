WITH
typed AS (
    SELECT
        product_id,
        product_category_name,
        try_cast(regexp_extract(COLUMNS('_(lenght|qty)$'), '^[0-9]{1,9}$') AS INT),
        try_cast(regexp_extract(COLUMNS('_(g|cm)$'), '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE)
    FROM raw_products
    WHERE product_id IS NOT NULL
),
chosen AS (
    SELECT DISTINCT ON (product_id) *, coalesce(product_category_name, 'uncategorized') AS category
    FROM typed
    ORDER BY ALL DESC
),
measured AS (
    SELECT
        *,
        [*COLUMNS('_(g|cm)$')] AS given,
        [
            coalesce(product_weight_g, median(product_weight_g) OVER peers),
            coalesce(product_length_cm, median(product_length_cm) OVER peers),
            coalesce(product_height_cm, median(product_height_cm) OVER peers),
            coalesce(product_width_cm, median(product_width_cm) OVER peers)
        ] AS filled
    FROM chosen
    WINDOW peers AS (PARTITION BY category)
)
SELECT
    product_id,
    category,
    coalesce(product_category_name_english, category) AS category_english,
    COLUMNS('_(lenght|qty)$'),
    filled[1] AS product_weight_g,
    filled[2] AS product_length_cm,
    filled[3] AS product_height_cm,
    filled[4] AS product_width_cm,
    list_count(filled) > list_count(given) AS imputed
FROM measured LEFT JOIN raw_category_translation t ON t.product_category_name = category
