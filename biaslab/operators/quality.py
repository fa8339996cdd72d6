"""Defect counts of the raw rating log, to validate a load before fitting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biaslab.functions import columns as C

CHECKS = [
    "rows",
    "null_rating",
    "off_scale_rating",
    "null_time",
    "bad_time",
    "exact_copies",
    "repeated_keys",
    "late_rows",
    "unknown_movie",
]

LATE_AFTER_S = 86400

# About so many ratings are compared in one task, which may hold each of them in memory.
TASK_ROWS = 1_000_000


def rows_per_key(ratings: DataFrame, n: int) -> DataFrame:
    """user_id, movie_id and the number of their distinct rows, among `n` ratings.

    Tasks follow the number of ratings, so that what one of them holds doesn't grow."""
    dealt = ratings.repartition(max(1, -(-n // TASK_ROWS)), "user_id", "movie_id")
    return dealt.groupBy(*ratings.columns).count().groupBy("user_id", "movie_id").agg(F.count(F.lit(1)).alias("rows"))


def rating_quality_report(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """One row per check: n and its share of all rows.

    Row-level checks are one aggregate. The copy and key checks need distinct counts of
    wide keys; they are exact. Rows are dealt out by user and movie once for both, over as many
    tasks as their number needs. The catalog check is a left join to the distinct movie ids
    of the catalog.
    """
    known = movies.select("movie_id").distinct().withColumn("_known", F.lit(True))
    r = ratings.join(known, "movie_id", "left")
    late = C.is_valid_epoch("rated_s") & (
        F.unix_micros(F.col("ingested_at")) > (F.col("rated_s") + F.lit(LATE_AFTER_S)) * F.lit(1000000)
    )
    row_level = r.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("rating").isNull(), 1)).alias("null_rating"),
        F.count(F.when(F.col("rating").isNotNull() & ~C.is_valid_rating("rating"), 1)).alias("off_scale_rating"),
        F.count(F.when(F.col("rated_s").isNull(), 1)).alias("null_time"),
        F.count(F.when(F.col("rated_s").isNotNull() & ~C.is_valid_epoch("rated_s"), 1)).alias("bad_time"),
        F.count(F.when(late, 1)).alias("late_rows"),
        F.count(F.when(F.col("_known").isNull(), 1)).alias("unknown_movie"),
    ).first()
    n = row_level["rows"]
    distinct_keys, distinct_rows = rows_per_key(ratings, n).agg(F.count(F.lit(1)), F.coalesce(F.sum("rows"), F.lit(0))).first()
    values = {k: row_level[k] for k in ["rows", "null_rating", "off_scale_rating", "null_time", "bad_time",
                                        "late_rows", "unknown_movie"]}
    values["exact_copies"] = n - distinct_rows
    values["repeated_keys"] = n - distinct_keys
    spark = ratings.sparkSession
    rows = [(c, int(values[c]), (values[c] / n) if n else None) for c in CHECKS]
    return spark.createDataFrame(rows, "check string, n bigint, share double")
