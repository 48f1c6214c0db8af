"""Box geometry: flat-earth area, text keys and the bounds struct."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from zonekit.functions.text import plain_decimal

# Kilometres per degree used by the flat approximation of a box's area.
KM_PER_DEGREE = 111.32

BOUNDS = ("lat_min", "lat_max", "lon_min", "lon_max")
BOX_DDL = "struct<lat_min:double,lat_max:double,lon_min:double,lon_max:double>"


def box_area_km2(lat_min: Column, lat_max: Column, lon_min: Column, lon_max: Column) -> Column:
    """Area of a box in km², keeping the multiplication order of the definition.

    ``(|Δlat| * 111.32) * (|Δlon| * 111.32 * cos(radians(mid latitude)))``.
    An inverted box gets a positive area (absolute differences), a zero-width
    box 0.  Equality of two areas is exact only if the order is kept.
    """
    height = F.abs(lat_max - lat_min) * F.lit(KM_PER_DEGREE)
    width = F.abs(lon_max - lon_min) * F.lit(KM_PER_DEGREE) * F.cos(F.radians((lat_min + lat_max) / F.lit(2.0)))
    return height * width


def density(count: Column, area_km2: Column) -> Column:
    """``count / area`` when the area is positive, else 0.0 (never divides by 0)."""
    return F.when(area_km2 > 0, count / area_km2).otherwise(F.lit(0.0))


def box_key(lat_min: Column, lat_max: Column, lon_min: Column, lon_max: Column) -> Column:
    """The four bounds as shortest decimals joined by ``_`` (e.g. ``-2.89_-2.865_36.812_36.85``)."""
    return F.concat_ws("_", plain_decimal(lat_min), plain_decimal(lat_max), plain_decimal(lon_min), plain_decimal(lon_max))


def struct_key(box: Column) -> Column:
    """``box_key`` of a box struct."""
    return box_key(box["lat_min"], box["lat_max"], box["lon_min"], box["lon_max"])
