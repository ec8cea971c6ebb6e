"""Planar vector arithmetic with IEEE results under ANSI mode."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def ieee_divide(num: Column, den: Column) -> Column:
    """num / den for doubles with IEEE 754 results for a zero denominator.

    ANSI mode raises on x / 0, so a zero denominator is branched explicitly:
    0/0 and NaN/0 give NaN, a positive numerator +Infinity, a negative one
    -Infinity.
    """
    return (F.when(den != 0, num / den)
            .when(F.isnan(num) | (num == 0), F.lit(float("nan")))
            .when(num > 0, F.lit(math.inf))
            .otherwise(F.lit(-math.inf)))


def heading(vx: Column, vy: Column) -> Column:
    """Orientation in radians from +x towards +y, atan2(vy, vx); NaN in, NaN out."""
    return F.when(F.isnan(vx) | F.isnan(vy), F.lit(float("nan"))).otherwise(F.atan2(vy, vx))


def distance(ax: Column, ay: Column, bx: Column, by: Column) -> Column:
    """Euclidean distance of two points."""
    return F.sqrt((ax - bx) * (ax - bx) + (ay - by) * (ay - by))


def is_finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(math.inf))
