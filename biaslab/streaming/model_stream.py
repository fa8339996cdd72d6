"""The error of a saved model on rating deliveries, week by week, as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biaslab.functions import columns as C
from biaslab.operators.saved_model import SavedModel
from biaslab.streaming.batches import BATCH_BYTES, latest, read_batches, write_batch
from biaslab.streaming.lines_stream import arriving_lines

SUMS = ["n_rows", "n_scored", "e1", "e2"]
SUM_COLUMNS = "week timestamp, n_rows bigint, n_scored bigint, e1 double, e2 double"
ROW_COLUMNS = "user_id bigint, movie_id bigint, rating double, ts timestamp"


def run_model_monitor(
    model: SavedModel, movies: DataFrame, landing_dir: str, out_dir: str, checkpoint_dir: str, batch_bytes: int = BATCH_BYTES
) -> None:
    """Score every valid rating line now in `landing_dir`, then stop (resumable).

    `movies` gives the genres of each movie. Each batch writes its valid ratings, and new sums for
    the weeks that they fall in: those of earlier batches plus its own. Late ratings change their week
    like any others. A replayed batch replaces its own folders only.
    """
    spark = model.tables.spark

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.where("reason is null").select("user_id", "movie_id", "rating", "ts"), f"{out_dir}/ratings", batch_id)
        rows = spark.read.schema(ROW_COLUMNS).parquet(f"{out_dir}/ratings/batch_id={batch_id}")
        scored = model.score(rows.join(movies.select("movie_id", "genres"), "movie_id", "left"))
        error = F.col("rating") - F.col("pred")
        sums = scored.groupBy(C.round_to_week("ts").alias("week")).agg(
            F.count(F.lit(1)).alias("n_rows"), F.count("pred").alias("n_scored"),
            F.coalesce(F.sum(error), F.lit(0.0)).alias("e1"), F.coalesce(F.sum(error * error), F.lit(0.0)).alias("e2"),
        )
        earlier = latest(read_batches(spark, f"{out_dir}/weeks", SUM_COLUMNS, before=batch_id), ["week"], SUMS)
        both = sums.join(earlier.toDF("week", *[f"old_{c}" for c in SUMS]), "week", "left")
        write_batch(both.select("week", *[(F.col(c) + F.coalesce(f"old_{c}", F.lit(0))).alias(c) for c in SUMS]), f"{out_dir}/weeks", batch_id)

    stream = arriving_lines(spark, landing_dir, batch_bytes).writeStream.foreachBatch(sink)
    stream.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start().awaitTermination()


def read_weekly_errors(model: SavedModel, out_dir: str) -> DataFrame:
    """week, n_rows, n_scored, bias and rmse so far, with the model's neighbour counts."""
    weeks = latest(read_batches(model.tables.spark, f"{out_dir}/weeks", SUM_COLUMNS), ["week"], SUMS)
    return weeks.select(
        "week", "n_rows", "n_scored", F.try_divide("e1", "n_scored").alias("bias"), F.sqrt(F.try_divide("e2", "n_scored")).alias("rmse"),
        F.lit(model.k_rate).cast("int").alias("k_rate"), F.lit(model.k_date).cast("int").alias("k_date"),
    )
