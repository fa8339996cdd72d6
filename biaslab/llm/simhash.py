"""Near-duplicate documents by SimHash, with a generalised pigeonhole search for close fingerprints.

The 64 bits are grouped into parts, correlated bits together. Part i gets its own threshold t_i,
with the sum of all t_i equal to the distance minus the number of parts plus one: two fingerprints
within the distance then differ by at most t_i bits in some part i. Dynamic programming over
estimated candidate counts chooses the thresholds; an estimate changes the cost, never the result.
Fingerprints meet under a part's value, are compared in full, and only as many links leave a task
as connect what it found.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.functions import arrow_udf

from biaslab.llm.components import components
from biaslab.llm.tables import read, saved

SAMPLE = 2000
BLOCK = 2048


def simhash(text: bytes, shingle: int) -> int:
    """A bit is set if it is set in over half of the hashes of all runs of `shingle` words."""
    words = text.lower().split()
    if not words:
        return 0
    joined, ends, at = b" ".join(words), [], -1
    for word in words:
        at += len(word) + 1
        ends.append(at)
    starts = [0, *(e + 1 for e in ends[:-1])]
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a:b], 42) for a, b in zip(starts, ends[shingle - 1 :])] or [digest(joined, 42)])
    rows = np.frombuffer(hashes, np.uint8).reshape(-1, 8)
    counts = np.zeros(64, np.int64)
    for first in range(0, len(rows), 4096):
        counts += np.unpackbits(rows[first : first + 4096], axis=1).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * counts > len(rows)).tobytes(), "big", signed=True)


def fingerprint_of(column, shingle: int):
    """The SimHash of a text column as a long; null counts as empty."""

    @arrow_udf("bigint")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(x or b"", shingle) for x in texts.cast(pa.binary()).to_pylist()], pa.int64())

    return hashed(column)


def grouped_bits(bits: np.ndarray, parts: int) -> list[list[int]]:
    """Bit numbers in `parts` groups of nearly equal size, each filled with the most correlated."""
    with np.errstate(invalid="ignore", divide="ignore"):
        close = np.nan_to_num(np.abs(np.corrcoef(bits.T))) if len(bits) > 1 else np.zeros((64, 64))
    left, groups = set(range(64)), []
    for size in (len(x) for x in np.array_split(np.arange(64), parts)):
        group = [max(sorted(left), key=lambda b: close[b, sorted(left)].sum())]
        left.discard(group[0])
        while len(group) < size:
            group.append(max(sorted(left), key=lambda b: close[b, group].sum()))
            left.discard(group[-1])
        groups.append(group)
    return groups


def search_plan(sample: np.ndarray, total: int, distance: int) -> list[tuple[list[int], int]]:
    """The cheapest (bits of a part, threshold) list; parts with threshold -1 are not searched."""
    bits = np.unpackbits(sample.astype(">i8").view(np.uint8).reshape(-1, 8), axis=1) if len(sample) else np.zeros((0, 64), np.uint8)
    best, plan = np.inf, []
    for parts in range(min(2, distance + 1), distance + 2):
        groups = grouped_bits(bits, parts)
        spare = distance - parts + 1
        choices: dict[int, tuple[float, list]] = {0: (0.0, [])}
        for group in groups:
            x = bits[:, group].astype(np.float32)
            apart = x @ (1 - x).T
            apart += apart.T
            pairs = max(1, len(x) * (len(x) - 1))
            costs = {-1: 0.0}
            for t in range(spare + parts):
                ball = sum(comb(len(group), k) for k in range(t + 1))
                near = max(0, (apart <= t).sum() - len(x)) / pairs
                costs[t] = total * ball * 20 + total * total * max(near, ball / 2 ** len(group))
            step = {}
            for used, (cost, chosen) in choices.items():
                for t, c in costs.items():
                    if cost + c < step.get(used + t, (np.inf,))[0]:
                        step[used + t] = (cost + c, [*chosen, (group, t)])
            choices = step
        cost, chosen = choices[spare]
        if cost < best:
            best, plan = cost, chosen
    return [(group, t) for group, t in plan if t >= 0]


def _forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what the links (a, b) connect: each value with its component's least."""
    values, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = at[: len(a)], at[len(a) :]
    label = np.arange(len(values))
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new[label]]
        if (new == label).all():
            break
        label = new
    linked = label != np.arange(len(values))
    return values[linked], values[label[linked]]


def _close_pairs(batches, distance: int):
    """Links among rows sorted by key, those at home under the key first."""
    held = None
    found_a, found_b, found = [], [], 0

    def within(key, value, home):
        nonlocal found_a, found_b, found
        at, shift = np.flatnonzero(home), 1
        while True:
            at = at[at + shift < len(key)]
            at = at[key[at + shift] == key[at]]
            if not len(at):
                return
            a, b = value[at], value[at + shift]
            near = (np.bitwise_count(a ^ b) <= distance) & (a != b)
            if near.any():
                found_a.append(a[near])
                found_b.append(b[near])
                found += int(near.sum())
                if found > 2_000_000:
                    a, b = _forest(np.concatenate(found_a), np.concatenate(found_b))
                    found_a, found_b, found = [a], [b], len(a)
            shift += 1

    for batch in batches:
        key = batch.column("key").to_numpy(zero_copy_only=False)
        value = batch.column("fp").to_numpy(zero_copy_only=False).view(np.uint64)
        home = batch.column("home").to_numpy(zero_copy_only=False)
        if held is not None:
            key, value, home = (np.concatenate(x) for x in zip(held, (key, value, home)))
        if not len(key):
            continue
        last = np.searchsorted(key, key[-1])
        within(key[:last], value[:last], home[:last])
        held = key[last:], value[last:], home[last:]
    if held is not None:
        within(*held)
    a, b = _forest(np.concatenate(found_a), np.concatenate(found_b)) if found else (np.empty(0, np.uint64),) * 2
    yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])


def _long(bits) -> Column:
    """A literal with these of the 64 bits set, counted from the highest."""
    return F.lit(int(np.uint64(sum(1 << (63 - b) for b in bits)).astype(np.int64))).cast("long")


def _probes(part: int, group: list[int], threshold: int) -> Column:
    """The values of a part within the threshold of a fingerprint's own, which is its home."""
    flips = F.array(*[_long(some) for k in range(threshold + 1) for some in combinations(group, k)])
    own = F.col("fp").bitwiseAND(_long(group))
    return F.transform(flips, lambda f: F.struct(F.lit(part).alias("part"), own.bitwiseXOR(f).alias("value"), (f == 0).alias("home")))


def close_links(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect all distinct `fp` values within `distance` bits of each other.

    Under a value that more than a block of fingerprints share, blocks are compared two at a
    time in tasks of their own, so none is compared in one piece."""
    total = fingerprints.count()
    sample = fingerprints.orderBy(F.xxhash64("fp")).limit(SAMPLE).toPandas()["fp"].to_numpy()
    probes = [_probes(part, group, threshold) for part, (group, threshold) in enumerate(search_plan(sample, total, distance))]
    rows = fingerprints.select("fp", F.explode(F.concat(*probes)).alias("p")).select("fp", "p.*")
    crowded = rows.where("home").groupBy("part", "value").count().where(F.col("count") > BLOCK)
    rows = rows.join(crowded, ["part", "value"], "left")
    blocks = F.coalesce(F.ceil(F.col("count") / BLOCK), F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64("fp"), blocks).cast("int")
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1))).withColumn("own", own)
    # A key stands for part, value and the two blocks; rows that share one by chance are compared
    # in full like all others.
    key = F.xxhash64("part", "value", F.least("own", "other"), F.greatest("own", "other"))
    rows = rows.select(key.alias("key"), "fp", "home").repartition("key").sortWithinPartitions("key", F.desc("home"))
    return rows.mapInArrow(lambda batches: _close_pairs(batches, distance), "a bigint, b bigint")


def fingerprint_groups(rows: DataFrame, distance: int) -> DataFrame:
    """Adds component_id to rows (doc_id, fp): the least doc_id of all documents reachable over
    fingerprints that differ in at most `distance` bits. It is null where no document has an id."""
    least = saved(rows.groupBy("fp").agg(F.min("doc_id").alias("least")))
    nodes = components(close_links(least.select("fp"), distance))
    least = least.join(nodes, least["fp"] == nodes["node"], "left").select("fp", "least", F.coalesce("root", "fp").alias("root"))
    roots = least.groupBy("root").agg(F.min("least").alias("component_id"))
    return rows.join(saved(least.join(roots, "root").select("fp", "component_id")), "fp")


def near_duplicates(docs: DataFrame, shingle: int, distance: int) -> DataFrame:
    """One row per document: doc_id, text_hash, fp, component_id. Repeated rows stay repeated."""
    rows = docs.select("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"), fingerprint_of(F.coalesce("text", F.lit("")), shingle).alias("fp"))
    return fingerprint_groups(saved(rows), distance)


def without_near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """`docs` with one document of each near-duplicate group: the one with the least id.

    Rows without an id come last in that order; of rows equal in id and text one is kept."""
    order = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "text_hash")
    groups = near_duplicates(docs, shingle, distance)
    roots = F.coalesce(F.col("component_id"), F.col("fp"))
    kept = groups.groupBy(F.col("component_id").isNull(), roots).agg(F.min(order).alias("k"))
    kept = kept.select(F.coalesce("k.doc_id", F.lit(0)).alias("k0"), F.col("k.none").alias("k1"), F.col("k.text_hash").alias("k2"))
    named = docs.toDF(*[f"c{i}" for i in range(len(docs.columns))])
    at = {name: f"c{i}" for i, name in enumerate(docs.columns)}
    named = named.withColumns({"k0": F.coalesce(at["doc_id"], F.lit(0)), "k1": F.col(at["doc_id"]).isNull(), "k2": F.xxhash64(F.coalesce(at["text"], F.lit("")))})
    named = named.join(kept, ["k0", "k1", "k2"], "left_semi").dropDuplicates(["k0", "k1", "k2"])
    return named.drop("k0", "k1", "k2").toDF(*docs.columns)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash over 4-word shingles and its group of near duplicates."""
    groups = near_duplicates(read(spark, data_dir, "documents"), shingle=4, distance=4)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
