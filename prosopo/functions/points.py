"""Well-known-text points and plain-degree distances."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .cleaning import col_of

_NUM = r"([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))"
# 'Point' in any case, blanks allowed, two numbers between parentheses, nothing else.
WKT_POINT = r"(?i)^\s*point\s*\(\s*" + _NUM + r"\s+" + _NUM + r"\s*\)\s*$"


def wkt_point(c) -> Column:
    """Struct ``(longitude double, latitude double, valid boolean)`` of a WKT point text."""
    s = col_of(c)
    ok = F.coalesce(s.rlike(WKT_POINT), F.lit(False))
    lon = F.when(ok, F.regexp_extract(s, WKT_POINT, 1).try_cast("double"))
    lat = F.when(ok, F.regexp_extract(s, WKT_POINT, 2).try_cast("double"))
    return F.struct(lon.alias("longitude"), lat.alias("latitude"), ok.alias("valid"))


def degree_distance(lon1, lat1, lon2, lat2) -> Column:
    """Euclidean distance in degrees, ``sqrt(dlon^2 + dlat^2)``."""
    return F.sqrt(F.pow(col_of(lon1) - col_of(lon2), 2) + F.pow(col_of(lat1) - col_of(lat2), 2))
