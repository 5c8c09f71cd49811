"""Exact ranks and running sums over a whole table without a single-task window.

A window with no partition key (or a two-valued one, such as a label) sorts
everything in one task. Here the ordering key is split into ranges by its
high bits; each range is ranked in its own task, and a small table of range
totals gives each range its offset. The result equals a global
``row_number`` / running sum, and no task holds more than one range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def bucketed_rank(df: DataFrame, group_cols: Sequence[str], bucket: Column,
                  order_cols: Sequence[str], rank_col: str = "rank") -> DataFrame:
    """Add the 1-based position of each row within ``group_cols`` by ``order_cols``.

    ``bucket`` must be a non-decreasing function of the ordering (for example
    the high bits of a hash that is the first ordering column), so that rows
    of a lower bucket always come first.
    """
    group_cols = list(group_cols)
    with_bucket = df.withColumn("_bucket", bucket)
    sizes = with_bucket.groupBy(*group_cols, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    # One row per (group, bucket). The join below finds both sides placed by these keys already.
    offsets = sizes.withColumn(
        "_offset",
        F.sum("_n").over(Window.partitionBy(*group_cols).orderBy("_bucket")
                         .rowsBetween(Window.unboundedPreceding, -1)),
    ).select(*group_cols, "_bucket", F.coalesce(F.col("_offset"), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*group_cols, "_bucket").orderBy(*order_cols)
    ranked = with_bucket.withColumn("_pos", F.row_number().over(within))
    return (ranked.join(offsets, [*group_cols, "_bucket"])
            .withColumn(rank_col, (F.col("_offset") + F.col("_pos")).cast("long"))
            .drop("_bucket", "_offset", "_pos"))
