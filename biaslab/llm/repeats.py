"""Removal of long passages that occur more than once in a corpus, by names of doubled length.

A position's name is 64 bits made from the bytes that start there: equal prefixes have equal
names. The pair of names at a position and at an offset behind it names a prefix twice as long, so
two pairings lead from a quarter of the threshold to the threshold. This is the naming step of
prefix doubling. It is done beside the text: names follow from content alone, so ranks of all
positions never have to be sorted across the corpus. Spark exchanges names twice, by their leading
bits, and answers which occur more than once. The first exchange holds one anchor per stretch of
text: the least name of the quarter-length prefixes inside a window. Equal windows have equal
anchors, so a window with a unique anchor cannot repeat and is never sent.

Each part of the texts sends a name once, so a passage that a third of all rows share costs one
entry per part, never a list of its copies.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from biaslab.llm.exchange import bucket_edges, dealt, packed, unpacked
from biaslab.llm.names import mixed, prefix_names, word_edges, word_names
from biaslab.llm.tables import neutral, read

CHUNK_BYTES = 1 << 17
NAMES_SCHEMA = "bucket int, part int, names binary"
REPLY_SCHEMA = "part int, step int, bucket int, repeated binary"


def paired(names: np.ndarray, offset: int) -> np.ndarray:
    """Names of longer prefixes from the names at each position and `offset` behind it."""
    return mixed(names[:-offset] * np.uint64(3) + mixed(names[offset:])) if offset else names


def window_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each `width` neighbouring values."""
    have = 1
    while have * 2 <= width:
        values = np.minimum(values[:-have], values[have:])
        have *= 2
    rest = width - have
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def _windows(texts: list[bytes], length: int):
    """Chunks of all windows: (text number, first start, where each anchor's run of windows
    begins, the anchors' names, the windows' names)."""
    quarter = -(-length // 4)

    def named(data: bytes, spans: list[tuple[int, int, int, int]]):
        short = prefix_names(np.frombuffer(data, np.uint8), quarter)
        if len(data) < length:
            return
        tagged = (short & ~np.uint64(0xFFFFFFFF)) | np.arange(len(short), dtype=np.uint64)
        anchor = window_least(tagged, length - quarter + 1) & np.uint64(0xFFFFFFFF)
        whole = paired(paired(short, quarter), length - 2 * quarter)
        for text, at, start, count in spans:
            place = anchor[at : at + count]
            runs = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
            yield text, start, runs, short[place[runs]], whole[at : at + count]

    held, spans, size = [], [], 0
    for text, data in enumerate(texts):
        for start in range(0, max(0, len(data) - length + 1), CHUNK_BYTES):
            piece = data[start : start + CHUNK_BYTES + length - 1]
            held.append(piece)
            spans.append((text, size, start, len(piece) - length + 1))
            size += len(piece)
            if size >= CHUNK_BYTES:
                yield from named(b"".join(held), spans)
                held, spans, size = [], [], 0
    if held:
        yield from named(b"".join(held), spans)


def _texts(table: pa.Table) -> list[bytes]:
    return [x or b"" for x in table.column("data").to_pylist()]


def _word_codes(texts: list[bytes]) -> list[bytes]:
    """Each text as the 8-byte names of its words."""
    names, counts = word_names(texts)
    return [n.tobytes() for n in np.split(names, np.cumsum(counts)[:-1])] if texts else []


def _word_spans(text: bytes, spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans of word codes as spans of the text, from the first word's start to the last one's end."""
    starts, stops = word_edges(text) if spans else ((), ())
    return [(int(starts[a // 8]), int(stops[b // 8 - 1])) for a, b in spans]


def _seen(names: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct names, and which of them this group holds more than once."""
    found, counts = np.unique(np.concatenate(names or [np.empty(0, np.uint64)]), return_counts=True)
    return found, counts > 1


def _anchor_names(windows: list) -> tuple[np.ndarray, np.ndarray]:
    # Neighbouring windows share an anchor, which counts once for each run of them. An anchor
    # that two chunks share counts twice, which only lets more windows through.
    return _seen([a for _, _, _, a, _ in windows])


def _sent(part: int, names: np.ndarray, bits: int) -> pa.Table:
    """One row for each bucket that gets names."""
    edges = bucket_edges(names, bits)
    full = np.flatnonzero(np.diff(edges))
    return pa.table({"bucket": pa.array(full, pa.int32()), "part": pa.array([part] * len(full), pa.int32()), "names": pa.array([packed(names[edges[b] : edges[b + 1]]) for b in full], pa.binary())})


def _reply(table: pa.Table, step: int) -> pa.Table:
    """For each group that sent names to this bucket: which of them another group sent as well."""
    lists = [unpacked(x) for x in table.column("names").to_pylist()]
    ordered = np.sort(np.concatenate(lists))
    shared = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    marks = []
    for x in lists:
        at = np.searchsorted(shared, x)
        marks.append(np.packbits(shared[np.minimum(at, len(shared) - 1)] == x if len(shared) else np.zeros(len(x), bool)).tobytes())
    n = len(lists)
    return pa.table({"part": table.column("part"), "step": pa.array([step] * n, pa.int32()), "bucket": table.column("bucket"), "repeated": pa.array(marks, pa.binary())})


def _repeated(replies: pa.Table, step: int, names: np.ndarray, own: np.ndarray, bits: int) -> np.ndarray:
    """The names that occur more than once, from this group's own counts and the replies."""
    out = own.copy()
    edges = bucket_edges(names, bits)
    for s, bucket, marks in zip(*(replies.column(c).to_pylist() for c in ("step", "bucket", "repeated"))):
        if s == step:
            a, b = edges[bucket], edges[bucket + 1]
            out[a:b] |= np.unpackbits(np.frombuffer(marks, np.uint8), count=b - a).astype(bool)
    return names[out]


def _among(sorted_names: np.ndarray, x: np.ndarray) -> np.ndarray:
    if not len(sorted_names):
        return np.zeros(len(x), bool)
    return sorted_names[np.minimum(np.searchsorted(sorted_names, x), len(sorted_names) - 1)] == x


def _candidates(windows: list, anchors: np.ndarray):
    """Windows whose anchor repeats: (text number, starts, names)."""
    for text, start, runs, anchor, whole in windows:
        keep = np.repeat(_among(anchors, anchor), np.diff(np.r_[runs, len(whole)]))
        if keep.any():
            yield text, start + np.flatnonzero(keep), whole[keep]


def remove_repeats(docs: DataFrame, length: int = 400, column: str = "text", words: bool = False) -> DataFrame:
    """Remove every byte covered by a `length`-byte string that also starts anywhere else.

    With `words` a passage is `length` words that follow each other; white space between them and
    the case of A to Z make no difference.
    Texts count as UTF-8 bytes and null as empty; matches never cross rows, copies may overlap
    and may lie in one text. Returns the other columns of `docs` and two more: `kept`,
    the remaining bytes, and `removed`, the array of maximal removed (start, stop) byte spans.
    A repeated row repeats its text, so all its copies lose it. Columns of `docs` named `kept`
    or `removed` are left out in favour of the results. Names are 64 bits long: a unique window
    is wrongly removed with a chance of about the number of windows over 2**64.
    """
    docs = docs.drop("kept", "removed")
    rows, names, bits = dealt(docs, column)
    out_fields = [f for f in rows.schema if f.name not in ("part", "data")]

    coded, length = (_word_codes, 8 * length) if words else (list, length)

    def send_anchors(table: pa.Table) -> pa.Table:
        return _sent(table.column("part")[0].as_py(), _anchor_names(_windows(coded(_texts(table)), length))[0], bits)

    def candidates(texts: list[bytes], replies: pa.Table) -> list:
        windows = list(_windows(texts, length))
        return list(_candidates(windows, _repeated(replies, 1, *_anchor_names(windows), bits)))

    def send_windows(table: pa.Table, replies: pa.Table) -> pa.Table:
        if not table.num_rows:
            return _sent(0, np.empty(0, np.uint64), bits)
        found = _seen([n for *_, n in candidates(coded(_texts(table)), replies)])
        return _sent(table.column("part")[0].as_py(), found[0], bits)

    def cut(table: pa.Table, replies: pa.Table) -> pa.Table:
        texts = _texts(table)
        windows = candidates(coded(texts), replies)
        repeated = _repeated(replies, 2, *_seen([n for *_, n in windows]), bits)
        starts: dict[int, list[np.ndarray]] = {}
        for text, at, n in windows:
            starts.setdefault(text, []).append(at[_among(repeated, n)])
        kept, removed = [], []
        for text, data in enumerate(texts):
            at = np.concatenate(starts.get(text) or [np.empty(0, np.int64)])
            first = np.flatnonzero(np.r_[True, np.diff(at) > length]) if len(at) else np.empty(0, np.int64)
            spans = list(zip(at[first].tolist(), (at[np.r_[first[1:], len(at)] - 1] + length).tolist())) if len(at) else []
            spans = _word_spans(data, spans) if words else spans
            edges = [0, *(x for span in spans for x in span), len(data)]
            kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
            removed.append([{"start": a, "stop": b} for a, b in spans])
        span = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
        return table.drop_columns(["part", "data"]).append_column("kept", pa.array(kept, pa.binary())).append_column("removed", pa.array(removed, span))

    def answered(sent: DataFrame, step: int) -> DataFrame:
        return sent.groupBy("bucket").applyInArrow(lambda t: _reply(t, step), REPLY_SCHEMA)

    grouped = rows.groupBy("part")
    first = answered(grouped.applyInArrow(send_anchors, NAMES_SCHEMA), 1)
    second = answered(grouped.cogroup(first.groupBy("part")).applyInArrow(send_windows, NAMES_SCHEMA), 2)
    schema = ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in out_fields), "kept binary", "removed array<struct<start: bigint, stop: bigint>>"])
    out = grouped.cogroup(first.unionByName(second).groupBy("part")).applyInArrow(cut, schema)
    return out.select(*[F.col(f"c{i}").alias(n) for i, n in enumerate(names) if n != column], "kept", "removed")


def without_repeats(docs: DataFrame, length: int = 400, words: bool = False) -> DataFrame:
    """`docs` with the text that remove_repeats() keeps, and `n_chars` to match where there is one.

    A character that a cut splits is left out. Documents that lose all stay, with an empty text.
    Null texts become empty; all other columns stay as they are, whatever their names."""
    rows, names = neutral(docs)
    at = {name: F.col(f"c{i}") for i, name in enumerate(names)}
    rest = remove_repeats(rows, length, f"c{names.index('text')}", words)
    text = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("\ufffd"), F.lit(""))
    at |= {"text": text} | ({"n_chars": F.length(text).cast("bigint")} if "n_chars" in at else {})
    return rest.select(*[value.alias(name) for name, value in at.items()])


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document loses when each byte inside a repeated 400-byte string is removed."""
    out = remove_repeats(read(spark, data_dir, "documents").select("doc_id", "text"), 400)
    removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda total, span: total + span["stop"] - span["start"])
    return out.select("doc_id", (F.octet_length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"), F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
