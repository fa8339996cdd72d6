"""Live aggregates of the rating log read as a stream of arriving files.

Three jobs:
- dedupe: one row per distinct rating (user, movie, rating, rated_s; nulls equal), written once,
  and for those that landed again later their first landing time and number of copies;
- late rows: rows that landed more than a delay after they were rated, routed to their
  own table by an exactly-once file sink while the dedupe stream runs beside it;
- live means: per movie and per week, count and mean of the clean log (latest valid
  rating per user and movie). The stream keeps the winning rating of each (user, movie)
  in its checkpointed state and emits the keys it changed; each micro-batch then moves
  the old rating out of its movie and week and the new one in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from biaslab.functions import columns as C
from biaslab.sources.tables import RATINGS_SCHEMA
from biaslab.streaming.batches import BATCH_BYTES, arriving, latest, read_batches, write_batch

LATE_DELAY_S = 30 * 86400

DEDUPE_COLUMNS = "user_id bigint, movie_id bigint, rating double, rated_s bigint, ingested_at timestamp, copies bigint"
RATING_KEY = ["user_id", "movie_id", "rating", "rated_s"]
WINNER_COLUMNS = "user_id bigint, movie_id bigint, rating double, rated_s bigint"
TOTAL_COLUMNS = "gkey bigint, n bigint, s double"


def _source(spark: SparkSession, landing_dir: str, batch_bytes: int) -> DataFrame:
    return arriving(spark, landing_dir, RATINGS_SCHEMA, batch_bytes)


def _start(stream, checkpoint_dir: str) -> StreamingQuery:
    return stream.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()


def _start_dedupe(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str, batch_bytes: int) -> StreamingQuery:
    # current_timestamp is one value per batch, and the same one when a batch is replayed.
    src = _source(spark, landing_dir, batch_bytes).withColumn("seen", F.current_timestamp())
    agg = src.groupBy(*RATING_KEY).agg(
        F.min("ingested_at").alias("ingested_at"), F.count(F.lit(1)).alias("copies"),
        (F.min("seen") < F.max("seen")).alias("again"),
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out_dir, batch_id, ["again"])

    return _start(agg.writeStream.outputMode("update").foreachBatch(sink), checkpoint_dir)


def run_dedupe_stream(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                      batch_bytes: int = BATCH_BYTES) -> None:
    """Write every distinct rating of the files now in `landing_dir` once, across restarts.

    Rows with again = false are the ratings, each written by the batch that first saw it. Rows with
    again = true correct landing time and copies of a rating that a later batch saw again.
    """
    _start_dedupe(spark, landing_dir, out_dir, checkpoint_dir, batch_bytes).awaitTermination()


def read_written_once(spark: SparkSession, out_dir: str) -> DataFrame:
    """The distinct ratings as first written."""
    return read_batches(spark, out_dir, DEDUPE_COLUMNS + ", again boolean").where("not again").drop("again", "batch_id")


def read_dedupe(spark: SparkSession, out_dir: str) -> DataFrame:
    """The distinct ratings with their first landing and all copies so far."""
    rows = read_batches(spark, out_dir, DEDUPE_COLUMNS + ", again boolean")
    # group keys may be null: compare them null-safely through a struct
    w = rows.groupBy(F.struct(*RATING_KEY).alias("k")).agg(
        F.max_by(F.struct("ingested_at", "copies"), F.col("batch_id")).alias("v")
    )
    return w.select(*[F.col(f"k.{c}").alias(c) for c in RATING_KEY], "v.ingested_at", F.col("v.copies").cast("long").alias("copies"))


def late_rows(src: DataFrame, delay_s: int = LATE_DELAY_S) -> DataFrame:
    """Rows with valid rated_s that landed more than delay_s after it; lag in days."""
    lag_s = (F.unix_micros("ingested_at") - F.col("rated_s") * F.lit(1000000)) / F.lit(1e6)
    return src.where(C.is_valid_epoch("rated_s") & (lag_s > F.lit(delay_s))).select(
        "user_id", "movie_id", "rated_s", "ingested_at", (lag_s / F.lit(86400.0)).alias("lag_days")
    )


def run_late_stream(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                    delay_s: int = LATE_DELAY_S, batch_bytes: int = BATCH_BYTES) -> None:
    """Run the dedupe stream into <out_dir>/ratings and, beside it, late rows into <out_dir>/late.

    Each has its own progress, so neither waits for the other."""
    main = _start_dedupe(spark, landing_dir, f"{out_dir}/ratings", f"{checkpoint_dir}/ratings", batch_bytes)
    late = late_rows(_source(spark, landing_dir, batch_bytes), delay_s).writeStream.format("parquet")
    side = _start(late.option("path", f"{out_dir}/late"), f"{checkpoint_dir}/late")
    for query in (side, main):
        query.awaitTermination()


def _group_keys(winners: DataFrame, by: str):
    if by == "movie":
        return F.col("movie_id")
    return C.week_start_seconds(F.timestamp_seconds(F.col("rated_s")))


def run_live_means_stream(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                          batch_bytes: int = BATCH_BYTES) -> None:
    """Maintain per-movie and per-week count and rating sum of the clean log."""
    src = _source(spark, landing_dir, batch_bytes)
    valid = src.where(C.is_valid_rating("rating") & C.is_valid_epoch("rated_s"))
    winners = valid.groupBy("user_id", "movie_id").agg(F.max(F.struct("rated_s", "ingested_at", "rating")).alias("w"))
    changed = winners.select("user_id", "movie_id", F.col("w.rating").alias("rating"), F.col("w.rated_s").alias("rated_s"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        # write the changed winners first and work from the written copy: the rest of the
        # batch then reads plain files, and a replay overwrites the same folder
        write_batch(batch.select("user_id", "movie_id", "rating", "rated_s"), f"{out_dir}/winners", batch_id)
        batch = spark.read.schema(WINNER_COLUMNS).parquet(f"{out_dir}/winners/batch_id={batch_id}")
        before = latest(read_batches(spark, f"{out_dir}/winners", WINNER_COLUMNS, before=batch_id),
                        ["user_id", "movie_id"], ["rating", "rated_s"])
        # Written too: both totals need them, and finding them reads all earlier winners.
        write_batch(before.join(batch.select("user_id", "movie_id"), ["user_id", "movie_id"], "left_semi"), f"{out_dir}/replaced", batch_id)
        old = spark.read.schema(WINNER_COLUMNS).parquet(f"{out_dir}/replaced/batch_id={batch_id}")
        for by in ("movie", "week"):
            plus = batch.select(_group_keys(batch, by).alias("gkey"), F.lit(1).alias("dn"), F.col("rating").alias("ds"))
            minus = old.select(_group_keys(old, by).alias("gkey"), F.lit(-1).alias("dn"), (-F.col("rating")).alias("ds"))
            delta = plus.unionByName(minus).groupBy("gkey").agg(F.sum("dn").alias("dn"), F.sum("ds").alias("ds"))
            prev = latest(read_batches(spark, f"{out_dir}/{by}_totals", TOTAL_COLUMNS, before=batch_id),
                          ["gkey"], ["n", "s"])
            new = delta.join(prev, "gkey", "left").select(
                "gkey", (F.coalesce(F.col("n"), F.lit(0)) + F.col("dn")).cast("long").alias("n"),
                (F.coalesce(F.col("s"), F.lit(0.0)) + F.col("ds")).alias("s"),
            )
            write_batch(new, f"{out_dir}/{by}_totals", batch_id)

    _start(changed.writeStream.outputMode("update").foreachBatch(sink), checkpoint_dir).awaitTermination()


def read_live_means(spark: SparkSession, out_dir: str, by: str) -> DataFrame:
    """Current count and mean per movie (by='movie') or per week (by='week')."""
    t = latest(read_batches(spark, f"{out_dir}/{by}_totals", TOTAL_COLUMNS), ["gkey"], ["n", "s"]).where(
        F.col("n") > 0
    )
    avg = (F.col("s") / F.col("n")).alias("avg_rating")
    if by == "movie":
        return t.select(F.col("gkey").alias("movie_id"), "n", avg)
    return t.select(F.timestamp_seconds(F.col("gkey")).alias("week"), "n", avg)
