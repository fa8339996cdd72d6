"""Training features that never look into the future."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from biaslab.functions import columns as C
from biaslab.operators.ranking import running_sums
from biaslab.workspace import written


def rating_history_features(ratings: DataFrame) -> DataFrame:
    """Each clean rating with number and mean of what its user and its movie had just before it.

    The history of a rating is the clean log as it stood before that second: a rating replaced
    later counts with its old value until then. `ratings` is the raw log.

    Every valid rating of a user for a movie changes the sums of both: the first one adds a rating,
    a later one only the difference. Features are running sums of these changes, in whole half stars
    and therefore exact. They run over slices of the time order, so that the history of one movie
    with a large part of the log is spread over many tasks.
    """
    valid = ratings.where(C.is_valid_rating("rating") & C.is_valid_epoch("rated_s"))
    events = valid.groupBy("user_id", "movie_id", "rated_s").agg(F.max(F.struct("ingested_at", "rating")).alias("w"))
    events = events.select("user_id", "movie_id", "rated_s", (2 * F.col("w.rating")).cast("long").alias("halves"))
    pair = Window.partitionBy("user_id", "movie_id").orderBy("rated_s")
    before = F.lag("halves").over(pair)
    events = written(events.select(
        "*", before.isNull().cast("long").alias("dn"), (F.col("halves") - F.coalesce(before, F.lit(0))).alias("ds"),
        F.lead("rated_s").over(pair).isNull().alias("stays"),
    ))

    rows = events.where("stays").select("user_id", "movie_id", "rated_s", "halves")
    for name in ("user", "movie"):
        key = f"{name}_id"
        seconds = events.groupBy(key, "rated_s").agg(F.sum("dn").alias("dn"), F.sum("ds").alias("ds"))
        sums = running_sums(seconds, [key], "rated_s", {"n": "dn", "s": "ds"})
        n, s = F.col("n") - F.col("dn"), F.col("s") - F.col("ds")
        known = sums.select(key, "rated_s", n.alias(f"{name}_n"), F.when(n > 0, s / (2 * n)).alias(f"{name}_mean"))
        rows = rows.join(known, [key, "rated_s"])
    return rows.select(
        "user_id", "movie_id", (F.col("halves") / 2).alias("rating"), C.epoch_to_ts("rated_s").alias("ts"),
        "user_n", "user_mean", "movie_n", "movie_mean",
    )
