"""Scalar column expressions used across the jobs.

All of them are built from Spark built-ins so that they stay JVM-side and
do not depend on the session time zone: instants are turned into local days
through epoch seconds, never through the session clock.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hawaii standard time is UTC-10 all year.
LOCAL_OFFSET_S = 10 * 3600
DAY_S = 86400
# Mean Earth radius used for great-circle distances, in metres.
EARTH_RADIUS_M = 6371008.8

# Island codes and the mapping region each belongs to; Maui County's islands form MN.
ISLAND_REGIONS = {"BI": "BI", "MA": "MN", "KO": "MN", "LA": "MN", "MO": "MN", "OA": "OA", "KA": "KA"}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_seconds(ts, offset_s: int = LOCAL_OFFSET_S) -> Column:
    """Seconds since the epoch on the local clock, less one second.

    The extra second makes a local day the interval (00:00, 24:00]: a reading
    stamped exactly at midnight closes the day before.
    """
    return F.unix_seconds(_col(ts)) - F.lit(offset_s + 1)


def local_day(ts, offset_s: int = LOCAL_OFFSET_S) -> Column:
    """Local day of a UTC instant, with midnight belonging to the day before."""
    return F.date_from_unix_date(F.floor(local_seconds(ts, offset_s) / DAY_S).cast("int"))


def local_hour_start(ts, offset_s: int = LOCAL_OFFSET_S) -> Column:
    """Start of the local hour of a UTC instant, as a timestamp whose UTC reading is the local wall time."""
    hour_index = F.floor(local_seconds(ts, offset_s) / 3600)
    return F.timestamp_seconds(hour_index * 3600)


def day_close_seconds(day) -> Column:
    """Epoch seconds at which a local day closes: 10:00 UTC of the next date."""
    return (F.unix_date(_col(day)).cast("long") + 1) * DAY_S + F.lit(LOCAL_OFFSET_S)


def haversine_m(lat1, lon1, lat2, lon2, radius_m: float = EARTH_RADIUS_M) -> Column:
    """Great-circle distance in metres between two points given in degrees."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dp = p2 - p1
    dl = F.radians(_col(lon2)) - F.radians(_col(lon1))
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * radius_m) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def haversine_py(lat1: float, lon1: float, lat2: float, lon2: float, radius_m: float = EARTH_RADIUS_M) -> float:
    p1, p2 = math.radians(lat1), math.radians(lat2)
    dp, dl = p2 - p1, math.radians(lon2 - lon1)
    a = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * radius_m * math.asin(min(1.0, math.sqrt(a)))


# Coefficients of the rational approximation 26.2.17 of Abramowitz and Stegun
# for the standard normal distribution function (absolute error below 7.5e-8).
_AS_P = 0.2316419
_AS_B = (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)


def normal_cdf(x) -> Column:
    """Standard normal distribution function Φ(x); Spark has no erf."""
    x = _col(x)
    ax = F.abs(x)
    t = F.lit(1.0) / (F.lit(1.0) + F.lit(_AS_P) * ax)
    poly = t * (F.lit(_AS_B[0]) + t * (F.lit(_AS_B[1]) + t * (F.lit(_AS_B[2]) + t * (F.lit(_AS_B[3]) + t * F.lit(_AS_B[4])))))
    upper = F.lit(1.0) - F.exp(-ax * ax / 2) / F.lit(math.sqrt(2 * math.pi)) * poly
    return F.when(x.isNull(), None).when(x >= 0, upper).otherwise(F.lit(1.0) - upper)


def normal_cdf_py(x: float) -> float:
    ax = abs(x)
    t = 1.0 / (1.0 + _AS_P * ax)
    poly = t * (_AS_B[0] + t * (_AS_B[1] + t * (_AS_B[2] + t * (_AS_B[3] + t * _AS_B[4]))))
    upper = 1.0 - math.exp(-ax * ax / 2) / math.sqrt(2 * math.pi) * poly
    return upper if x >= 0 else 1.0 - upper


def rain_percentile(mm, meanlog, sdlog, pop) -> Column:
    """Zero-inflated log-normal distribution function of a daily amount.

    ``1 - pop`` for a dry day, else ``1 - pop + pop * Φ((ln mm - meanlog) / sdlog)``.
    """
    mm, meanlog, sdlog, pop = _col(mm), _col(meanlog), _col(sdlog), _col(pop)
    z = (F.log(F.when(mm > 0, mm)) - meanlog) / sdlog
    return F.when(mm.isNull(), None).when(mm <= 0, F.lit(1.0) - pop).otherwise(F.lit(1.0) - pop + pop * normal_cdf(z))


def region_of_island(island, mapping: dict[str, str] | None = None) -> Column:
    """Mapping region of an island code; NULL for unknown codes."""
    mapping = ISLAND_REGIONS if mapping is None else mapping
    code = F.upper(F.trim(_col(island)))
    expr = None
    for k, v in mapping.items():
        expr = F.when(code == k, F.lit(v)) if expr is None else expr.when(code == k, F.lit(v))
    return expr.otherwise(F.lit(None).cast("string"))


def data_version(age_days) -> Column:
    """Release status by age in days: preliminary, provisional, operational, archival."""
    a = _col(age_days)
    return (
        F.when(a < 1, F.lit(None).cast("string"))
        .when(a == 1, "preliminary")
        .when(a <= 32, "provisional")
        .when(a <= 180, "operational")
        .otherwise("archival")
    )


def quality_label(r2) -> Column:
    """Map quality from cross-validation R²."""
    r = _col(r2)
    return (
        F.when(r.isNull(), F.lit(None).cast("string"))
        .when(r >= 0.8, "high")
        .when(r >= 0.6, "good")
        .when(r >= 0.4, "moderate")
        .when(r >= 0.2, "low")
        .otherwise("lowest")
    )


def round_half_even_pct(num, den) -> Column:
    """``round(num / den, 3) * 100`` with halves to even; NULL when ``den`` is 0."""
    return F.bround(F.try_divide(_col(num).cast("double"), _col(den).cast("double")), 3) * 100


def correlation(x, y) -> F.Column:
    """Pearson correlation as an aggregate; NULL when either side is constant, where the built-in raises an error."""
    x, y = (F.col(c) if isinstance(c, str) else c for c in (x, y))
    both = x.isNotNull() & y.isNotNull()
    return F.try_divide(F.covar_pop(x, y), F.stddev_pop(F.when(both, x)) * F.stddev_pop(F.when(both, y)))
