"""Geographic constants for Brazil, where the marketplace operates, and distance calculation."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, radians, sin, sqrt

# Brazil's bounding box in degrees, and the codes of its 26 states and federal district.
LATITUDE_LIMITS = (-33.75, 5.27)
LONGITUDE_LIMITS = (-73.98, -34.79)
STATE_CODES = (
    "AC AL AM AP BA CE DF ES GO MA MG MS MT PA PB PE PI PR RJ RN RO RR RS SC SE SP TO"
).split()

EARTH_RADIUS_KM = 6371


def haversine_km(start: Column, end: Column) -> Column:
    """Return the distance in km between two ``struct<lat, lng>`` points; null if either is null."""
    sin_half_dlat = sin(radians(end["lat"] - start["lat"]) / 2)
    sin_half_dlng = sin(radians(end["lng"] - start["lng"]) / 2)
    cos_lat_product = cos(radians(start["lat"])) * cos(radians(end["lat"]))
    haversine = F.pow(sin_half_dlat, 2) + cos_lat_product * F.pow(sin_half_dlng, 2)
    return 2 * EARTH_RADIUS_KM * asin(sqrt(haversine))
