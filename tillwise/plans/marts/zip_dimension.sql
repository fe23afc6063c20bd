WITH tallied AS (
    SELECT
        geolocation_zip_code_prefix AS zip_code_prefix,
        lat,
        lng,
        geolocation_city AS city,
        geolocation_state AS state,
        count(city) OVER (PARTITION BY zip_code_prefix, city) AS in_city,
        count(state) OVER (PARTITION BY zip_code_prefix, state) AS in_state
    FROM valid_points
)
SELECT
    zip_code_prefix,
    count(*) AS points,
    avg(lat) AS lat,
    avg(lng) AS lng,
    first(city ORDER BY in_city DESC, city) AS city,
    first(state ORDER BY in_state DESC, state) AS state
FROM tallied
GROUP BY zip_code_prefix
