"""Column-level functions: distance, time buckets, timestamp parsing, JSON messages."""

from fleetlens.functions.geo import EARTH_RADIUS_KM, haversine_km, haversine_term
from fleetlens.functions.time import bucket_micros, is_timestamp_text, parse_timestamp_text, time_bucket
from fleetlens.functions.values import nan_to_null

__all__ = [
    "EARTH_RADIUS_KM",
    "bucket_micros",
    "haversine_km",
    "haversine_term",
    "is_timestamp_text",
    "nan_to_null",
    "parse_timestamp_text",
    "time_bucket",
]
