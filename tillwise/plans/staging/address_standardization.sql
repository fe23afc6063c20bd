WITH written (party, party_id, parts) AS (
    SELECT 'customer', customer_id, [customer_zip_code_prefix, customer_city, customer_state]
    FROM raw_customers
    QUALIFY 1 = row_number() OVER (
        PARTITION BY customer_id
        ORDER BY customer_unique_id DESC, customer_zip_code_prefix DESC, customer_city DESC,
            customer_state DESC
    )
    UNION ALL
    SELECT 'seller', seller_id, [seller_zip_code_prefix, seller_city, seller_state]
    FROM raw_sellers
    QUALIFY 1 = row_number() OVER (
        PARTITION BY seller_id
        ORDER BY seller_zip_code_prefix DESC, seller_city DESC, seller_state DESC
    )
    UNION ALL
    SELECT 'point', NULL, [geolocation_zip_code_prefix, geolocation_city, geolocation_state]
    FROM (SELECT DISTINCT * FROM raw_geolocation)
), standard AS (
    -- For Latin script, strip_accents equals decomposing and dropping the marks.
    SELECT
        party,
        party_id,
        lpad(nullif(regexp_extract(tidy[1], '^[0-9]{1,5}$'), ''), 5, '0') AS zip_code_prefix,
        nullif(translate(strip_accents(tidy[2]), upper(letters), letters), '') AS city,
        nullif(translate(tidy[3], letters, upper(letters)), '') AS state
    FROM (
        SELECT
            *,
            [trim(regexp_replace(part, '[ \t\r\n]+', ' ', 'g'), ' ') FOR part IN parts] AS tidy,
            'abcdefghijklmnopqrstuvwxyz' AS letters
        FROM written
    )
), cities AS (
    SELECT zip_code_prefix, first(city ORDER BY votes DESC, city) AS reference_city
    FROM (
        SELECT zip_code_prefix, city, count(*) AS votes FROM standard
        WHERE party = 'point' AND city IS NOT NULL GROUP BY ALL
    )
    GROUP BY ALL
), states AS (
    SELECT zip_code_prefix, first(state ORDER BY votes DESC, state) AS reference_state
    FROM (
        SELECT zip_code_prefix, state, count(*) AS votes FROM standard
        WHERE party = 'point' AND state IS NOT NULL GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT
    *,
    CASE
        WHEN zip_code_prefix IS NULL OR city IS NULL OR state IS NULL THEN 'incomplete'
        WHEN reference_city IS NULL OR reference_state IS NULL THEN 'unverified'
        WHEN state != reference_state THEN 'state_differs'
        WHEN city != reference_city THEN 'city_differs'
        ELSE 'ok'
    END AS status
FROM standard LEFT JOIN cities USING (zip_code_prefix) LEFT JOIN states USING (zip_code_prefix)
WHERE party_id IS NOT NULL
