"""Exact running counts in value order without a single-task window.

Rows are range-partitioned on (group, value); each partition is one contiguous slice of
the order. Per-partition totals (a table of partitions x groups rows) give each slice
its offset, and the running count inside a slice is a window bounded by the slice.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_count(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col,
    weight_col: str,
    out: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add `out`: sum of `weight_col` over rows of the same group with order value <= this row's.

    `df` must have one row per (group, order value). `order_col` is a column name or a
    list of sort expressions.
    """
    return running_sums(df, group_cols, order_col, {out: weight_col}, partitions)


def running_sums(
    df: DataFrame, group_cols: Sequence[str], order_col, weights: Mapping[str, str], partitions: int | None = None
) -> DataFrame:
    """`running_count` of several whole-number columns in one pass; `weights` maps each new column
    to the one that it sums.

    The slices are checkpointed so the range partition assignment is fixed for both branches of
    the computation.
    """
    group_cols = list(group_cols)
    order = list(order_col) if isinstance(order_col, (list, tuple)) else [order_col]
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sliced = df.repartitionByRange(n, *group_cols, *order).withColumn("_slice", F.spark_partition_id())
    sliced = sliced.checkpoint(eager=True)
    totals = sliced.groupBy("_slice", *group_cols).agg(*[F.sum(w).alias(f"_t_{out}") for out, w in weights.items()])
    before = Window.partitionBy(*(group_cols or [F.lit(0)])).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_slice", *group_cols, *[F.coalesce(F.sum(f"_t_{out}").over(before), F.lit(0)).alias(f"_off_{out}") for out in weights]
    )
    inside = Window.partitionBy("_slice", *group_cols).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranked = sliced.join(offsets, ["_slice", *group_cols])
    sums = {out: (F.sum(w).over(inside) + F.col(f"_off_{out}")).cast("long") for out, w in weights.items()}
    return ranked.withColumns(sums).drop("_slice", *[f"_off_{out}" for out in weights])
