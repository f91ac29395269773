"""Column functions: plain Spark expressions, evaluated inside whole-stage codegen."""

from pluvio.functions.columns import (
    EARTH_RADIUS_M,
    LOCAL_OFFSET_S,
    data_version,
    haversine_m,
    local_day,
    local_hour_start,
    normal_cdf,
    quality_label,
    rain_percentile,
    region_of_island,
    round_half_even_pct,
)

__all__ = [
    "EARTH_RADIUS_M",
    "LOCAL_OFFSET_S",
    "data_version",
    "haversine_m",
    "local_day",
    "local_hour_start",
    "normal_cdf",
    "quality_label",
    "rain_percentile",
    "region_of_island",
    "round_half_even_pct",
]
