WITH
places AS (
    SELECT geolocation_zip_code_prefix AS zip, radians(avg(lat)) AS lat, radians(avg(lng)) AS lng
    FROM valid_points
    GROUP BY ALL
),
shipped AS (
    SELECT price, freight_value, 2 * 6371 * asin(sqrt(
        sin((a.lat - b.lat) / 2) ^ 2 + cos(a.lat) * cos(b.lat) * sin((a.lng - b.lng) / 2) ^ 2
    )) AS km
    FROM sold
    LEFT JOIN (
        SELECT seller_id, max(seller_zip_code_prefix) AS origin FROM raw_sellers GROUP BY ALL
    ) USING (seller_id)
    LEFT JOIN (
        SELECT customer_id AS greatest_customer_id, max(customer_zip_code_prefix) AS destination
        FROM raw_customers
        GROUP BY ALL
    ) USING (greatest_customer_id)
    LEFT JOIN places a ON a.zip = origin
    LEFT JOIN places b ON b.zip = destination
)
SELECT
    (250 * floor(km / 250))::INT AS from_km,
    count(*) AS items,
    avg(freight_value)::DOUBLE AS avg_freight,
    avg(price)::DOUBLE AS avg_price,
    100 * sum(freight_value)::DOUBLE / sum(price) AS freight_ratio_pct
FROM shipped
GROUP BY ALL
