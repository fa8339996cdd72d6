"""Exact per-group selection of the rows with the smallest hash, safe for hot groups.

A window partitioned by group would put a whole group into one task; with a
stratum or a heavy user holding a large share of rows that task becomes the job.
Instead rows are counted per (group, hash prefix) with map-side combining, the
running count per group is taken over at most 16**prefix_chars bucket rows, and
only the rows of the single boundary bucket of each group are ranked exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def mark_lowest(
    df: DataFrame,
    group_cols: Sequence[str],
    hash_col: str,
    quota: Callable[[Column], Column],
    flag: str,
    prefix_chars: int = 4,
    few_groups: bool = False,
) -> DataFrame:
    """Add boolean `flag`: true for the quota(n) rows of each group with the smallest `hash_col`.

    `hash_col` must be a fixed-width lowercase hex string, unique within a group, so that
    string order equals numeric order and there are no ties. `quota` maps the group's row
    count to the number of rows to select. With `few_groups`, for groups as few as strata, their cuts
    are sent to all tasks and the rows stay where they are.
    """
    group_cols = list(group_cols)
    d = df.withColumn("_pre", F.substring(F.col(hash_col), 1, prefix_chars))
    buckets = d.groupBy(*group_cols, "_pre").agg(F.count(F.lit(1)).alias("_c"))
    by_group = Window.partitionBy(*group_cols)
    running = by_group.orderBy("_pre").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    b = (
        buckets.withColumn("_n", F.sum("_c").over(by_group))
        .withColumn("_upto", F.sum("_c").over(running))
        .withColumn("_q", quota(F.col("_n")))
    )
    before = F.col("_upto") - F.col("_c")
    cuts = b.where((before < F.col("_q")) & (F.col("_q") <= F.col("_upto"))).select(
        *group_cols, F.col("_pre").alias("_cut"), (F.col("_q") - before).alias("_take")
    )
    joined = d.join(F.broadcast(cuts) if few_groups else cuts, group_cols, "left")
    inside = joined.where(F.col("_pre") == F.col("_cut"))
    outside = joined.where(F.col("_cut").isNull() | (F.col("_pre") != F.col("_cut")))
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(hash_col))
    inside = inside.withColumn(flag, rank <= F.col("_take"))
    outside = outside.withColumn(flag, F.coalesce(F.col("_pre") < F.col("_cut"), F.lit(False)))
    return inside.unionByName(outside).drop("_pre", "_cut", "_take")
