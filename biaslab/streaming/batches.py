"""Tables written one folder per micro-batch, replay-safe.

A micro-batch writes its rows to <table>/batch_id=<id> with overwrite, so a batch that is
replayed after a failure replaces its own earlier output and nothing else. Reads of the
state before a batch only look at smaller batch ids.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biaslab.workspace import Workspace


# Files of about this size in all make one micro-batch.
BATCH_BYTES = 64 * 2**30


def arriving(spark: SparkSession, landing_dir: str, schema, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """The parquet files that arrive in `landing_dir`, as a stream."""
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", str(batch_bytes)).parquet(landing_dir)


def write_batch(df: DataFrame, table_dir: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{table_dir}/batch_id={batch_id}")


def read_batches(spark: SparkSession, table_dir: str, schema: str, before: int | None = None) -> DataFrame:
    """All rows written so far (optionally only by batches before `before`), with batch_id."""
    ws = Workspace(spark, table_dir)
    if not ws.names() and not ws._fs.exists(ws._Path(table_dir)):
        return spark.createDataFrame([], schema + ", batch_id int")
    names = [n for n in ws.names() if n.startswith("batch_id=")]
    if not names:
        return spark.createDataFrame([], schema + ", batch_id int")
    df = spark.read.schema(schema + ", batch_id int").option("basePath", table_dir).parquet(table_dir)
    if before is not None:
        df = df.where(F.col("batch_id") < before)
    return df


def latest(df: DataFrame, key: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Per key, the values of the row of the greatest batch_id."""
    w = df.groupBy(*key).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return w.select(*key, *[F.col(f"_v.{v}").alias(v) for v in values])
