"""From raw documents to packed training sequences, in five stages.

Toxic documents go, one document of each group of near duplicates stays, passages that occur more
than once are removed, sources are mixed to their target weights, and the result is packed into
sequences of token ids. Each stage takes (spark, docs, data_dir), and works on all that the stage
before has written.

Null texts count as empty, and extra columns go along unchanged. Empty tables stay empty. Of rows that are
equal in id and text one is kept, by the stage for near duplicates.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from biaslab.llm.mixing import mixed_documents
from biaslab.llm.packing import pack, token_pieces
from biaslab.llm.repeats import without_repeats
from biaslab.llm.simhash import without_near_duplicates
from biaslab.llm.tables import checkpoint_folder, read
from biaslab.llm.toxicity import without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return without_toxic(docs, read(spark, data_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return without_near_duplicates(docs, shingle=4, distance=4)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Passages of more than 50 words that occur again go from all their places; documents that lose
    all of their text stay, with an empty one."""
    return without_repeats(docs, length=51, words=True)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return pack(token_pieces(docs.select("doc_id", "text"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("source_mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over `documents`; each result is written to a new folder beside the session's
    checkpoints and read again."""
    folder = f"{checkpoint_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
