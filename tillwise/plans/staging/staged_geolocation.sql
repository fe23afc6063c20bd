SELECT * EXCLUDE (lat, lng) REPLACE (lat AS geolocation_lat, lng AS geolocation_lng)
FROM valid_points
