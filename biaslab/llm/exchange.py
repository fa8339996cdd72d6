"""Exchange of 64-bit names between groups of texts.

Texts are dealt into parts of bounded size. A part sends its sorted distinct names to buckets of
leading bits, a bucket answers each part, and the part reads the answers in the order of its own
names. A name that many texts share travels once per part."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

from biaslab.llm.tables import neutral, parts_for

PART_BYTES = 8 << 20


def dealt(docs: DataFrame, column: str = "text") -> tuple[DataFrame, list[str], int]:
    """(rows, column names, bits): `docs` with columns c0, c1, ..., the text as bytes in `data`
    (null is empty) and its `part`; `bits` is the number of leading bits that make a bucket."""
    rows, names = neutral(docs)
    text = f"c{names.index(column)}"
    parts = parts_for(docs.select(F.sum(F.octet_length(column))).first()[0], PART_BYTES)
    data = F.coalesce(text, F.lit("")).cast("binary")
    rows = rows.withColumn("part", F.pmod(F.xxhash64(rows.columns[0], data), F.lit(parts)).cast("int")).withColumn("data", data).drop(text)
    return rows, names, min(20, max(6, (parts - 1).bit_length()))


def bucket_edges(names: np.ndarray, bits: int) -> np.ndarray:
    """Where each bucket begins among sorted names, and their number at the end."""
    return np.r_[0, np.searchsorted(names, np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits)), len(names)]


def packed(numbers: np.ndarray) -> bytes:
    """Sorted 64-bit numbers as byte planes, the highest first, which compress well."""
    return numbers.astype(">u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view(">u8").ravel().astype(np.uint64)
