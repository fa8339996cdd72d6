"""Shared reading and text helpers of the corpus operators."""

from __future__ import annotations

import math
import tempfile

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def text_of(docs: DataFrame, column: str = "text") -> Column:
    """The text, with null read as empty."""
    return F.coalesce(docs[column], F.lit(""))


def id_remainder(column: str, parts: int) -> Column:
    """A row's fold: crc32 of its id written as text, modulo `parts`. A null id falls into fold 0."""
    return F.coalesce(F.pmod(F.crc32(F.col(column).cast("string")), F.lit(parts)), F.lit(0)).cast("int")


def parts_for(amount: float | None, each: int) -> int:
    """How many parts of about `each` units hold `amount`; at least one."""
    return max(1, math.ceil((amount or 0) / each))


def neutral(docs: DataFrame) -> tuple[DataFrame, list[str]]:
    """The rows with columns named c0, c1, ..., so that added columns can clash with none."""
    return docs.toDF(*[f"c{i}" for i in range(len(docs.columns))]), docs.columns


def checkpoint_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder. Sessions without one get a temporary folder."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(context.getConf().get("spark.checkpoint.dir") or tempfile.mkdtemp(prefix="checkpoints-"))
    return context.getCheckpointDir()


def saved(df: DataFrame) -> DataFrame:
    """The rows written to the session's checkpoint folder and read from there, so that a lost
    executor costs no recomputation."""
    checkpoint_folder(df.sparkSession)
    return df.checkpoint()
