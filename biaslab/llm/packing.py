"""Packing documents into training sequences of fixed length, best fit decreasing.

Best fit decreasing looks only at lengths, and a length is at most the capacity. So the plan is
made from the histogram of lengths: all pieces of one length are placed together, and open bins
with equal room are kept together as runs of bin numbers. A bin that takes a piece is then the
tightest, so it takes equal pieces until no more fit, before the next bin of its run gets any. A segment tree over the room left finds
the tightest open bin in logarithmic time. The plan has a number of lines that depends on the
capacity, not on the corpus. Pieces then look up their bin by their rank among equal lengths.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict, deque
from unicodedata import is_normalized

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from tokenizers import Tokenizer

from biaslab.llm.names import located_words
from biaslab.llm.tables import neutral, parts_for, read, saved

RANK_ROWS = 20_000
#: Byte-level vocabularies write each byte that has no visible character as the next one from 256 on.
_HIDDEN = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
BYTE_UNITS = {b: 256 + i for i, b in enumerate(_HIDDEN)}


class WordIds:
    """Token ids of words, for a byte-level tokenizer that lower-cases and splits at white space.

    Distinct words are encoded once and found again by name. A word of letters only is one unit for
    the tokenizer and goes straight to its merge rules; a single full stop or comma behind one is a
    unit of its own. All other words take the tokenizer's whole way.
    """

    def __init__(self, tokenizer: str, most: int = 1_000_000):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = True
        self.known: dict[int, bytes] = {}
        self.most = most
        self.marks = {mark: self._one(mark) for mark in ".,"}

    def _one(self, word: str) -> bytes:
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def _word(self, word: str) -> bytes:
        if word[-1] in self.marks and len(word) > 1 and word[:-1].isalpha():
            return self._word(word[:-1]) + self.marks[word[-1]]
        lower = word.lower()
        if not lower.isalpha() or "\u03a3" in word or not is_normalized("NFC", word):
            return self._one(word)
        units = lower if lower.isascii() else lower.encode().decode("latin-1").translate(BYTE_UNITS)
        return np.array([token.id for token in self.tokenizer.model.tokenize(units)], "<u4").tobytes()

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        names, spelled, place, counts = located_words(texts)
        if len(self.known) > self.most:
            self.known.clear()
        keys = names.tolist()
        new = [i for i, k in enumerate(keys) if k not in self.known]
        self.known.update(zip([keys[i] for i in new], [self._word(spelled[i].decode()) for i in new]))
        ids = [self.known[k] for k in keys]
        lengths = np.array([len(x) // 4 for x in ids], np.int64)
        table, first = np.frombuffer(b"".join(ids), "<u4"), np.cumsum(lengths) - lengths
        sizes = lengths[place]
        ends = np.cumsum(sizes)
        every = table[np.arange(ends[-1] if len(ends) else 0) + np.repeat(first[place] - ends + sizes, sizes)]
        return np.split(every, np.r_[0, ends][np.cumsum(counts)[:-1]])


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0, column: str = "text") -> DataFrame:
    """All other columns of `docs` and, for each piece of a text: piece, start, length, ids_crc32.

    A text's ids are followed by `end_id`; only longer ones are cut, every `capacity` ids. Null is
    an empty text, which is one piece holding just the end. The tokenizer must lower-case and drop
    white space, as word-level vocabularies with word ends do.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    docs = docs.drop("piece", "start", "length", "ids_crc32")
    rows, names = neutral(docs)
    text = f"c{names.index(column)}"
    rows = rows.withColumn(text, F.coalesce(text, F.lit("")).cast("binary"))
    end = np.array([end_id], "<u4").tobytes()
    others = [f for f in rows.schema if f.name != text]

    def cut(batches):
        words = WordIds(model.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                some = batch.slice(start, 1000)
                at, out = [], {k: [] for k in ("piece", "start", "length", "ids_crc32")}
                for row, ids in enumerate(words.encode(some.column(text).to_pylist())):
                    ids = ids.tobytes() + end
                    for piece, first in enumerate(range(0, len(ids), 4 * capacity)):
                        part = ids[first : first + 4 * capacity]
                        at.append(row)
                        for k, v in zip(out, (piece, first // 4, len(part) // 4, zlib.crc32(part))):
                            out[k].append(v)
                kept = [some.column(f.name).take(pa.array(at, pa.int64())) for f in others]
                yield pa.RecordBatch.from_arrays([*kept, pa.array(out["piece"], pa.int32()), *(pa.array(out[k], pa.int64()) for k in ("start", "length", "ids_crc32"))], [*(f.name for f in others), *out])

    schema = ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in others), "piece int, start bigint, length bigint, ids_crc32 bigint"])
    out = rows.mapInArrow(cut, schema)
    return out.select(*[F.col(f"c{i}").alias(n) for i, n in enumerate(names) if n != column], "piece", "start", "length", "ids_crc32")


class OpenBins:
    """A segment tree over room left; each leaf holds runs (first bin, count) with that room."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.any = [False] * (2 * self.size)
        self.runs: dict[int, deque] = defaultdict(deque)

    def _mark(self, room: int) -> None:
        at = room + self.size
        self.any[at] = bool(self.runs[room])
        while at > 1:
            at //= 2
            self.any[at] = self.any[2 * at] or self.any[2 * at + 1]

    def put(self, room: int, first: int, count: int) -> None:
        self.runs[room].append((first, count))
        self._mark(room)

    def tightest(self, length: int) -> int | None:
        """The least room of an open bin that is at least `length`."""
        at = length + self.size
        if self.any[at]:
            return length
        while at > 1:
            if at % 2 == 0 and self.any[at + 1]:
                at += 1
                while at < self.size:
                    at = 2 * at + (not self.any[2 * at])
                return at - self.size
            at //= 2
        return None

    def take(self, room: int, most: int) -> tuple[int, int]:
        first, count = self.runs[room].popleft()
        if count > most:
            self.runs[room].appendleft((first + most, count - most))
            count = most
        self._mark(room)
        return first, count


def best_fit_plan(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Lines (length, from_rank, first_bin, offset, each): from that rank on, pieces of that length go
    to consecutive bins, `each` to a bin, the first of them at the offset."""
    bins, made, lines = OpenBins(capacity), 0, []
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = bins.tightest(length)
            # Fewer pieces than fill a bin all go to one.
            each = min((room or capacity) // length, left)
            if room is None:
                room, first, count = capacity, made, left // each
                made += count
            else:
                first, count = bins.take(room, left // each)
            lines.append((length, rank, first, capacity - room, each))
            if room > each * length:
                bins.put(room - each * length, first, count)
            rank, left = rank + count * each, left - count * each
    return pd.DataFrame(lines, columns=["length", "from_rank", "first_bin", "offset", "each"])


def ranked(rows: DataFrame, group: str, total: int) -> DataFrame:
    """Adds `rank`, from 0 within each value of `group`, without gathering a group in one task.

    Rows are first written, so that their slices stay the same when a task runs again."""
    slices = parts_for(total, RANK_ROWS)
    rows = saved(rows.withColumn("slice", F.floor(F.rand(7) * slices).cast("int")))
    sizes = rows.groupBy("slice", group).count()
    before = Window.partitionBy(group).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("slice", group, F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("slice", group).orderBy(F.lit(0))
    rows = rows.withColumn("rank", F.row_number().over(within) - 1)
    return rows.join(sizes, ["slice", group]).withColumn("rank", F.col("rank") + F.col("before")).drop("slice", "before")


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Adds sequence_id and offset to pieces with a `length` from 1 to `capacity`.

    The sequences are those of best fit decreasing over all pieces. Pieces of equal length are
    interchangeable, so which of them gets which place is arbitrary. An empty table stays empty.
    Columns named sequence_id or offset are replaced; all others stay, whatever their names."""
    pieces, names = neutral(pieces.drop("sequence_id", "offset"))
    size = f"c{names.index('length')}"
    pieces = saved(pieces)
    # At most one row for each length up to the capacity.
    counts = {r[size]: r["count"] for r in pieces.groupBy(size).count().collect()}
    plan = pieces.sparkSession.sparkContext.broadcast(best_fit_plan(counts, capacity))
    rows = ranked(pieces, size, sum(counts.values()))
    schema = [f for f in rows.schema if f.name != "rank"]

    def place(batches):
        lines = plan.value
        keys = lines["length"].to_numpy() * (1 << 44) + lines["from_rank"].to_numpy()
        order = np.argsort(keys)
        keys, first, ranks, offset, each = keys[order], *(lines[c].to_numpy()[order] for c in ("first_bin", "from_rank", "offset", "each"))
        for batch in batches:
            rank = batch.column("rank").to_numpy()
            length = batch.column(size).to_numpy()
            line = np.searchsorted(keys, length * (1 << 44) + rank, "right") - 1
            further, turn = np.divmod(rank - ranks[line], each[line])
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in schema), pa.array(first[line] + further, pa.int64()), pa.array(offset[line] + turn * length, pa.int64())], [*(f.name for f in schema), "sequence_id", "offset"])

    packed = rows.mapInArrow(place, ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in schema), "sequence_id bigint, offset bigint"]))
    return packed.select(*[F.col(f"c{i}").alias(n) for i, n in enumerate(names)], "sequence_id", "offset")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token pieces with their place in sequences of at most 2048 tokens."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return pack(token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))
