"""Geospatial distance expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordersight.functions.numeric import clip, nan_to_null

EARTH_RADIUS_KM = 6371.0


def great_circle_km(
    from_lat: Column, from_lng: Column, to_lat: Column, to_lng: Column
) -> Column:
    """Return the haversine distance between two points given in degrees, or null if a coordinate is missing."""

    def haversine(degrees: Column) -> Column:
        return F.pow(F.sin(F.radians(degrees) / 2), 2)

    cos_lat_product = F.cos(F.radians(from_lat)) * F.cos(F.radians(to_lat))
    hav_central_angle = haversine(to_lat - from_lat) + cos_lat_product * haversine(
        to_lng - from_lng
    )
    # For antipodal points, floating-point error can push the value just outside the domain of asin.
    return (
        2
        * EARTH_RADIUS_KM
        * F.asin(F.sqrt(clip(nan_to_null(hav_central_angle), 0.0, 1.0)))
    )
