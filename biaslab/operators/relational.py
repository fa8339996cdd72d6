"""Ranking and binning helpers shared by the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def kth_largest(df: DataFrame, col: str, k: int):
    """The k-th largest value of `col` (the smallest when there are fewer than k rows).

    A distributed top-k: each partition keeps k rows and only those are merged.
    """
    rows = df.select(col).where(F.col(col).isNotNull()).orderBy(F.desc(col)).limit(k).collect()
    return rows[-1][0] if rows else None


def top_k_with_ties(df: DataFrame, col: str, k: int, rank_col: str = "rank") -> DataFrame:
    """Rows whose `col` is at least the k-th largest, with rank = 1 + rows with a larger value.

    The cut value is found by a distributed top-k; the rank window runs only over the kept
    rows (k plus ties).
    """
    cut = kth_largest(df, col, k)
    if cut is None:
        return df.where(F.lit(False)).withColumn(rank_col, F.lit(None).cast("int"))
    kept = df.where(F.col(col) >= F.lit(cut))
    return kept.withColumn(rank_col, F.rank().over(Window.partitionBy(F.lit(0)).orderBy(F.desc(col))).cast("int"))


def equal_width_histogram(values: DataFrame, series: str, value: str, bins, one_if_equal: bool = True) -> DataFrame:
    """Equal-width bins from the least to the greatest value per series, every bin returned.

    values: series, value. bins: a column expression of the series' value count m, or an int.
    A value v falls in bin floor((v - lo) / w) + 1, the maximum in the last bin; a series
    whose values are all equal has one bin, or with `one_if_equal` False all bins, the first
    holding every value. Per-series bounds come from one aggregate;
    counting is a second aggregate on (series, bin); empty bins come from a sequence.
    """
    bounds = values.groupBy(series).agg(
        F.min(value).alias("_lo"), F.max(value).alias("_hi"), F.count(value).alias("_m")
    )
    nb = bins if not isinstance(bins, int) else F.lit(bins)
    bounds = bounds.withColumn(
        "_nb", nb.cast("int") if not one_if_equal else F.when(F.col("_hi") > F.col("_lo"), nb.cast("int")).otherwise(F.lit(1))
    ).withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.col("_nb"))
    j = values.join(F.broadcast(bounds), series)
    raw = F.floor((F.col(value) - F.col("_lo")) / F.col("_w")).cast("int") + 1
    b = F.when(F.col("_w") == 0, F.lit(1)).otherwise(F.least(raw, F.col("_nb")))
    counts = j.where(F.col(value).isNotNull()).groupBy(series, b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = bounds.select(series, "_lo", "_w", "_nb", F.explode(F.sequence(F.lit(1), F.col("_nb"))).alias("bin"))
    out = grid.join(counts, [series, "bin"], "left")
    return out.select(
        series,
        F.col("bin").cast("int").alias("bin"),
        (F.col("_lo") + (F.col("bin") - 1) * F.col("_w")).alias("lo"),
        F.when(F.col("bin") == F.col("_nb"), F.col("_lo") + F.col("_nb") * F.col("_w"))
        .otherwise(F.col("_lo") + F.col("bin") * F.col("_w"))
        .alias("hi"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )
