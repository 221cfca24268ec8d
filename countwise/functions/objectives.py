"""Per-row objectives as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def squared_distance_value(point: Column | str, target: Column | str) -> Column:
    """sum_i (point_i - target_i)^2; 0 for empty vectors."""
    diff2 = F.zip_with(_col(point), _col(target), lambda p, t: (p - t) * (p - t))
    return F.aggregate(diff2, F.lit(0.0), lambda acc, x: acc + x)


def squared_distance_gradient(point: Column | str, target: Column | str) -> Column:
    """2 (point - target), elementwise."""
    return F.zip_with(_col(point), _col(target), lambda p, t: F.lit(2.0) * (p - t))


def squared_distance(point: Column | str, target: Column | str) -> Column:
    """``struct(value, gradient)`` of the squared distance at ``point``."""
    return F.struct(
        squared_distance_value(point, target).alias("value"),
        squared_distance_gradient(point, target).alias("gradient"),
    )


def constant_point(like: Column | str, value: float) -> Column:
    """A point with every coordinate ``value``, as long as ``like``."""
    return F.transform(_col(like), lambda x: F.lit(float(value)))
