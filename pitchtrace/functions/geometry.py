"""Planar distance and exact fixed-point sums of distances."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Distances that feed an equality test (a maximum, a tie) are summed as
# whole millionths, so every engine and partitioning gets the same sum.
MICROS = 1_000_000


def planar_distance(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """sqrt(dx^2 + dy^2) in the pitch plane; null when any coordinate is null."""
    dx = x1 - x2
    dy = y1 - y2
    return F.sqrt(dx * dx + dy * dy)


def to_micros(distance: Column) -> Column:
    """Round half up to a whole number of millionths, as a long; NaN becomes null."""
    safe = F.when(~F.isnan(distance), distance)
    return F.floor(safe * F.lit(float(MICROS)) + F.lit(0.5)).cast("bigint")


def from_micros(micros: Column) -> Column:
    """A sum of millionths back to a double."""
    return micros.cast("double") / F.lit(float(MICROS))
