"""What the corrected version of a match changes in the stored observations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchtrace.functions.geometry import planar_distance

KEY = ("match_id", "frame", "track_id")
VALUES = ("trackable_object", "x", "y", "z")


def _least(is_new: bool) -> Column:
    """The first version of an observation by its values, nulls last."""
    ordered = F.struct(*(c for v in VALUES for c in (F.col(v).isNull().alias(f"no_{v}"), F.col(v))))
    return F.min(F.when(F.col("is_new") == F.lit(is_new), ordered))


def correction_report(stored: DataFrame, corrections: DataFrame) -> DataFrame:
    """Per match in ``corrections``: observations removed, added, unchanged, identified, reassigned and moved, and how far.

    Both tables meet in one grouping by observation, which also collapses repeated rows before they are shuffled.
    """
    columns = [*KEY, *VALUES]
    old = stored.join(corrections.select("match_id").distinct(), "match_id", "left_semi")
    rows = (old.select(*columns, F.lit(False).alias("is_new"))
            .union(corrections.select(*columns, F.lit(True).alias("is_new"))))
    both = rows.groupBy(*KEY).agg(_least(False).alias("old"), _least(True).alias("new"))
    known, found = F.col("old").isNotNull(), F.col("new").isNotNull()
    same = {v: F.col(f"old.{v}").eqNullSafe(F.col(f"new.{v}")) for v in VALUES}
    identity, kept = F.col("old.trackable_object"), known & found
    moved = kept & ~(same["x"] & same["y"])
    shift = planar_distance(F.col("old.x"), F.col("old.y"), F.col("new.x"), F.col("new.y"))
    return both.groupBy("match_id").agg(
        F.count_if(~found).alias("n_removed"), F.count_if(~known).alias("n_added"),
        F.count_if(kept & same["trackable_object"] & same["x"] & same["y"] & same["z"]).alias("n_same"),
        F.count_if(kept & identity.isNull() & F.col("new.trackable_object").isNotNull()).alias("n_identified"),
        F.count_if(kept & identity.isNotNull() & ~same["trackable_object"]).alias("n_reassigned"),
        F.count_if(moved).alias("n_moved"), F.avg(F.when(moved, shift)).alias("mean_shift"))
