"""Genre effects: per whole genre string and per single genre.

Rows are first reduced per genre string (a few hundred groups at most), and only those
partial sums are split into single genres, so no rating row is ever exploded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biaslab.functions import columns as C

MIN_SUPPORT = 1000


def genre_combo_effect(rows: DataFrame, residual: Column, min_support: int = MIN_SUPPORT) -> DataFrame:
    """Per exact genre string: n rows and the unshrunk mean residual, n >= min_support."""
    g = rows.where(F.col("genres").isNotNull()).groupBy("genres").agg(
        F.count(F.lit(1)).alias("n"), F.avg(residual).alias("b_genres")
    )
    return g.where(F.col("n") >= F.lit(min_support)).select("genres", F.col("n").cast("long"), "b_genres")


def single_genre_effect(rows: DataFrame, residual: Column, shared: bool) -> DataFrame:
    """Per single genre: n rows and mean carried value.

    Every genre of a row carries the row's residual (shared=False) or the residual divided
    by the row's number of genres (shared=True).
    """
    per = rows.where(F.col("genres").isNotNull()).groupBy("genres").agg(
        F.count(F.lit(1)).alias("c"), F.sum(residual).alias("s")
    )
    carried = F.col("s") / C.genre_count("genres") if shared else F.col("s")
    ex = per.select(F.explode(C.split_genres("genres")).alias("genre"), "c", carried.alias("s"))
    g = ex.groupBy("genre").agg(F.sum("c").alias("n"), F.sum("s").alias("s"))
    return g.select("genre", F.col("n").cast("long"), (F.col("s") / F.col("n")).alias("b_genre"))


def combine_genre_effects(test: DataFrame, single: DataFrame, mu: float) -> DataFrame:
    """rmse of mu + mean and mu + sum of single-genre effects of each test row's genres.

    Pieces without an effect are ignored; rows with none are not scored. The combination
    is computed once per distinct genre string and joined back to the rows.
    """
    strings = test.where(F.col("genres").isNotNull()).select("genres").distinct()
    pieces = strings.select("genres", F.explode(C.split_genres("genres")).alias("genre"))
    comb = pieces.join(single.select("genre", "b_genre"), "genre").groupBy("genres").agg(
        F.avg("b_genre").alias("b_mean"), F.sum("b_genre").alias("b_sum")
    )
    j = test.join(comb, "genres")
    e_mean = F.col("rating") - F.lit(mu) - F.col("b_mean")
    e_sum = F.col("rating") - F.lit(mu) - F.col("b_sum")
    one = j.agg(
        F.sqrt(F.avg(e_mean * e_mean)).alias("rmse_mean"),
        F.sqrt(F.avg(e_sum * e_sum)).alias("rmse_sum"),
        F.count(F.lit(1)).alias("n"),
    )
    return one.selectExpr("stack(2, 'mean', rmse_mean, n, 'sum', rmse_sum, n) as (combine, rmse, n_scored)").select(
        "combine", "rmse", F.col("n_scored").cast("long")
    )
