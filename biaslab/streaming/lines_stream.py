"""Continuous ingestion of delivered rating lines into typed and quarantine tables.

Files are read incrementally with a fixed schema. Re-sent lines (same file and line
number, including a file head sent again after a restart) are dropped by the stream's
own deduplication state, which is checkpointed with the read progress; each micro-batch
writes its valid and quarantined rows to its own replay-safe folders. A restart resumes
from the last committed batch, so no line is lost or written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biaslab.sources import lines as L
from biaslab.sources.tables import LINES_SCHEMA
from biaslab.streaming.batches import BATCH_BYTES, arriving, read_batches, write_batch

RATINGS_COLUMNS = "source_file string, line_no bigint, user_id bigint, movie_id bigint, rating double, ts timestamp"
QUARANTINE_COLUMNS = "source_file string, line_no bigint, line string, reason string"


def arriving_lines(spark: SparkSession, landing_dir: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Parsed rating lines as they arrive, each file and line number once."""
    fresh = arriving(spark, landing_dir, LINES_SCHEMA, batch_bytes).dropDuplicates(["source_file", "line_no"])
    return L.parse_rating_lines(fresh, dedupe=False, keep_line=True)


def run_rating_lines_stream(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str, batch_bytes: int = BATCH_BYTES
) -> None:
    """Process every file now in `landing_dir`, then stop (resumable)."""
    parsed = arriving_lines(spark, landing_dir, batch_bytes)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_batch(batch.where(F.col("reason").isNull()).select(
            "source_file", "line_no", "user_id", "movie_id", "rating", "ts"), f"{out_dir}/ratings", batch_id)
        write_batch(batch.where(F.col("reason").isNotNull()).select(
            "source_file", "line_no", "line", "reason"), f"{out_dir}/quarantine", batch_id)
        batch.unpersist()

    q = (
        parsed.writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def read_rating_lines_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """The ingested lines in the shape of the batch parser: typed columns plus reason."""
    ok = read_batches(spark, f"{out_dir}/ratings", RATINGS_COLUMNS).drop("batch_id").withColumn(
        "reason", F.lit(None).cast("string")
    )
    bad = read_batches(spark, f"{out_dir}/quarantine", QUARANTINE_COLUMNS).select(
        "source_file", "line_no",
        F.lit(None).cast("long").alias("user_id"), F.lit(None).cast("long").alias("movie_id"),
        F.lit(None).cast("double").alias("rating"), F.lit(None).cast("timestamp").alias("ts"), "reason",
    )
    return ok.unionByName(bad)
