SELECT
    count(*) AS total,
    count(DISTINCT geolocation_state) AS total_states,
    count(DISTINCT geolocation_city) AS total_cities,
    nullif(count(*) FILTER (lat NOT BETWEEN -33.75 AND 5.27), 0) AS invalid_lat,
    nullif(count(*) FILTER (lng NOT BETWEEN -73.98 AND -34.79), 0) AS invalid_lng,
    -- The codes of Brazil's 26 states and federal district.
    nullif(count(*) FILTER (NOT list_contains(
        split(
            'AC AL AM AP BA CE DF ES GO MA MG MS MT PA PB PE PI PR RJ RN RO RR RS SC SE SP TO', ' '
        ),
        geolocation_state
    )), 0) AS invalid_states
FROM points
