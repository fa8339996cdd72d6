"""Log probabilities of texts under a bigram model held in a log-frequency Bloom filter.

A bigram's count is quantised on a logarithmic scale, and the filter holds the bigram once for
each step up to its count. A lookup probes step after step until one is missing, so a count comes
back exactly or, rarely, too high. The filter has eight bits for each entry at any size. It lies in
buckets of bigrams, and ranges of buckets are broadcast one after the other, each of bounded size;
every range answers the bigrams that fall into it. Counts of single words are exact: each part of
the texts asks for the words it holds. Texts are written once as numbers of their words, so that no
later step reads or moves the texts themselves.

A word's probability mixes the share of its bigram among its predecessor's with its own share of
all words. The weights depend on how often the predecessor was seen and are chosen on all texts
learned from, each word's own occurrence left out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from biaslab.llm.exchange import PART_BYTES, bucket_edges, dealt
from biaslab.llm.names import mixed, word_names
from biaslab.llm.tables import id_remainder, read, saved

END = np.uint64(0x5BD1E995)
BASE = 1.5
PROBES = 3
BITS_PER_ENTRY = 8
MOST_SENT_BYTES = 256 << 20
STEPS = np.ceil(BASE ** np.arange(100)).astype(np.float64)
WEIGHTS = np.array([0.0, 0.001, 0.003, 0.01, 0.03, 0.07, 0.15, 0.3, 0.5, 0.7, 0.9])
CLASSES = 48
LOOKUPS = 1 << 18
DOCS = 32


class Tokens:
    """Words of some texts, each text closed by one end: `names` of distinct words (sorted), `ids`
    into them, and the first position of each text."""

    def __init__(self, names: np.ndarray, ids: np.ndarray, lengths: np.ndarray):
        self.names, self.ids, self.lengths = names, ids, lengths
        self.starts = np.cumsum(lengths) - lengths
        self.before = np.empty_like(ids)
        self.before[1:] = ids[:-1]
        self.before[self.starts] = np.searchsorted(names, END)

    @classmethod
    def of(cls, texts: list[bytes]) -> Tokens:
        words, counts = word_names(texts)
        lengths = counts + 1
        names = np.full(lengths.sum(), END)
        inside = np.ones(len(names), bool)
        inside[np.cumsum(lengths) - 1] = False
        names[inside] = words
        return cls(*np.unique(names, return_inverse=True), lengths)

    def pairs(self) -> np.ndarray:
        return mixed(mixed(self.names[self.before]) * np.uint64(3) + self.names[self.ids])


def _texts(table) -> list[bytes]:
    return [x or b"" for x in table.column("data").to_pylist()]


def _positions(pairs: np.ndarray, step: np.ndarray | int, probe: int, bits: np.ndarray | int) -> np.ndarray:
    salt = np.uint64(0x9E3779B97F4A7C15) * np.asarray(np.asarray(step) * PROBES + probe + 1).astype(np.uint64)
    return ((mixed(pairs ^ salt) >> np.uint64(32)) * np.asarray(bits).astype(np.uint64)) >> np.uint64(32)


def filter_bucket(names: np.ndarray, counts: np.ndarray) -> bytes:
    """One bucket's share of the filter for distinct bigrams with their counts."""
    steps = np.searchsorted(STEPS, counts, "right")
    bits = 8 * max(8, int(steps.sum()) * BITS_PER_ENTRY // 8)
    marks = np.zeros(bits, bool)
    for step in range(int(steps.max(initial=0))):
        own = names[steps > step]
        for probe in range(PROBES):
            marks[_positions(own, step, probe, bits).astype(np.int64)] = True
    return np.packbits(marks).tobytes()


def bucket_ranges(sizes: dict[int, int], most_bytes: int) -> list[list[int]]:
    """The buckets in order, in ranges of at most `most_bytes`; a larger bucket is a range of its own."""
    ranges, held = [], 0
    for bucket in sorted(sizes):
        if not ranges or held + sizes[bucket] > most_bytes:
            ranges.append([])
            held = 0
        ranges[-1].append(bucket)
        held += sizes[bucket]
    return ranges


class CountFilter:
    """A range of the filter's buckets: their numbers in order, their sizes in bytes and their bits."""

    def __init__(self, buckets: list[int], sizes: list[int], data: bytes, bucket_bits: int):
        self.data, self.shift = np.frombuffer(data, np.uint8), np.uint64(64 - bucket_bits)
        self.lowest, spread = buckets[0], np.zeros(buckets[-1] - buckets[0] + 1, np.int64)
        spread[np.array(buckets) - self.lowest] = sizes
        self.first, self.bits = 8 * (np.cumsum(spread) - spread), 8 * spread

    def steps(self, pairs: np.ndarray) -> np.ndarray:
        """How many steps each bigram of these buckets has; 0 for unknown ones."""
        out = np.zeros(len(pairs), np.uint8)
        bucket = (pairs >> self.shift).astype(np.int64) - self.lowest
        at = np.flatnonzero(self.bits[bucket])
        for step in range(len(STEPS)):
            for probe in range(PROBES):
                place = self.first[bucket[at]] + _positions(pairs[at], step, probe, self.bits[bucket[at]]).astype(np.int64)
                at = at[(self.data[place >> 3] >> (7 - (place & 7)).astype(np.uint8)) & 1 == 1]
            if not len(at):
                break
            out[at] = step + 1
        return out


def _small(numbers: np.ndarray) -> bytes:
    """The numbers as compressed byte planes."""
    return pa.compress(numbers.view(np.uint8).reshape(len(numbers), numbers.itemsize).T.tobytes(), "zstd", asbytes=True)


def _whole(data: bytes, count: int, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data, size * count, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(size, count).T).view(kind).ravel()


def language_model_scores(docs: DataFrame, learn) -> DataFrame:
    """All columns of `docs` but the text, and n_tokens, n_known, train_tokens, base_score, score.

    `learn` is a condition on `docs`: the texts to learn from. Words are what lies between ASCII
    white space, A to Z in lower case; each text, also an empty or null one, is closed by one end.
    base_score sums log10 of the words' own smoothed shares, score that of the mixed ones. A word
    not learned from any text has the share of a single unseen word in both. Columns of `docs`
    with the names of results are replaced."""
    docs = docs.withColumn("learned from", F.coalesce(learn, F.lit(False)))
    docs = docs.drop("n_tokens", "n_known", "train_tokens", "base_score", "score")
    rows, names, bits = dealt(docs)
    flag = f"c{names.index('learned from')}"
    kept = [f for f in rows.schema if f.name not in ("part", "data", flag)]
    carried = [*(f.name for f in kept), flag]

    def slices(batches):
        return (batch.slice(i, DOCS) for batch in batches for i in range(0, batch.num_rows, DOCS))

    def part_of(held: list[pa.RecordBatch], number: int) -> pa.RecordBatch:
        tokens = Tokens.of([x for some in held for x in _texts(some)])
        columns = {"part": pa.array([number], pa.int64()), "kinds": pa.array([len(tokens.names)], pa.int64()), "tokens": pa.array([len(tokens.ids)], pa.int64())}
        for name, data in (("names", tokens.names), ("ids", tokens.ids.astype(np.uint32))):
            columns[name] = pa.array([_small(data)], pa.binary())
        for name, values in (("lengths", pa.array(tokens.lengths)), *((c, pa.concat_arrays([some.column(c) for some in held])) for c in carried)):
            columns[name] = pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
        return pa.RecordBatch.from_arrays([*columns.values()], [*columns])

    def cut(batches):
        number, held, size = TaskContext.get().partitionId() << 32, [], 0
        for some in slices(batches):
            held.append(some)
            size += sum(map(len, _texts(some)))
            if size > PART_BYTES:
                yield part_of(held, number)
                number, held, size = number + 1, [], 0
        if held:
            yield part_of(held, number)

    def parts_in(table):
        """(part, its tokens, whether each token is learned from) of some written parts."""
        for row in table.select(["part", "kinds", "tokens", "names", "ids", "lengths", flag]).to_pylist():
            names = _whole(row["names"], row["kinds"], np.uint64)
            ids = _whole(row["ids"], row["tokens"], np.uint32).astype(np.int64)
            tokens = Tokens(names, ids, np.array(row["lengths"], np.int64))
            yield row["part"], tokens, np.repeat(np.array(row[flag], bool), tokens.lengths)

    def sent(part: int, names: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        edges = bucket_edges(names, bits)
        full = np.flatnonzero(np.diff(edges))
        own = [slice(edges[b], edges[b + 1]) for b in full]
        return pa.RecordBatch.from_arrays([pa.array(full, pa.int32()), pa.array([part] * len(full), pa.int64()), pa.array(np.diff(edges)[full], pa.int32()), pa.array([_small(names[x]) for x in own], pa.binary()), pa.array([_small(counts[x].astype(np.uint32)) for x in own], pa.binary())], ["bucket", "part", "size", "names", "counts"])

    def ask(batches):
        for batch in batches:
            for part, tokens, learned in parts_in(batch):
                yield sent(part, tokens.names, np.bincount(tokens.ids[learned], minlength=len(tokens.names)))

    def send_pairs(batches):
        for batch in batches:
            for part, tokens, learned in parts_in(batch):
                yield sent(part, *np.unique(tokens.pairs()[learned], return_counts=True))

    def summed(table: pa.Table) -> tuple[list[np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
        """The lists of names, the distinct names, the places of all among them, and their counts."""
        lists = [_whole(x, n, np.uint64) for x, n in zip(table.column("names").to_pylist(), table.column("size").to_pylist())]
        counts = [_whole(x, n, np.uint32) for x, n in zip(table.column("counts").to_pylist(), table.column("size").to_pylist())]
        found, at = np.unique(np.concatenate(lists), return_inverse=True)
        return lists, found, at, np.bincount(at, np.concatenate(counts), len(found)).astype(np.int64)

    def answer(table: pa.Table) -> pa.Table:
        lists, _, at, sums = summed(table)
        replies = np.split(sums[at], np.cumsum([len(x) for x in lists])[:-1])
        n = len(lists)
        return pa.table({"part": table.column("part"), "pairs": pa.array([False] * n), "bucket": table.column("bucket"), "size": table.column("size"), "counts": pa.array([_small(x) for x in replies], pa.binary()), "words": pa.array([int(sums.sum())] * n), "kinds": pa.array([int((sums > 0).sum())] * n)})

    def build(table: pa.Table) -> pa.Table:
        _, found, _, sums = summed(table)
        return pa.table({"bucket": table.column("bucket")[:1], "bits": pa.array([filter_bucket(found, sums)], pa.binary())})

    spark = docs.sparkSession
    lists = "".join(f", {c} array<{rows.schema[c].dataType.simpleString()}>" for c in carried)
    parts = saved(rows.select("data", *carried).mapInArrow(cut, "part bigint, kinds bigint, tokens bigint, names binary, ids binary, lengths array<bigint>" + lists))
    coded = parts.select("part", "kinds", "tokens", "names", "ids", "lengths", flag)
    asked = "bucket int, part bigint, size int, names binary, counts binary"
    replies = saved(coded.mapInArrow(ask, asked).groupBy("bucket").applyInArrow(answer, "part bigint, pairs boolean, bucket int, size int, counts binary, words bigint, kinds bigint"))
    sizes = replies.groupBy("bucket").agg(F.first("words").alias("words"), F.first("kinds").alias("kinds")).agg(F.sum("words"), F.sum("kinds")).first()
    words, kinds = sizes[0] or 0, sizes[1] or 0
    answers = replies.select("part", "pairs", "bucket", "size", "counts")
    filters = saved(coded.mapInArrow(send_pairs, asked).groupBy("bucket").applyInArrow(build, "bucket int, bits binary"))
    held = {r[0]: r[1] for r in filters.select("bucket", F.octet_length("bits")).collect()}

    def found_in(buckets: list[int]) -> DataFrame:
        """For each part the steps of its distinct bigrams in a range of buckets, in order."""
        among = F.col("bucket").between(buckets[0], buckets[-1])
        data = b"".join(r["bits"] for r in sorted(filters.where(among).collect()))
        shared = spark.sparkContext.broadcast((buckets, [held[b] for b in buckets], data, bits))

        def find(batches):
            some = CountFilter(*shared.value)
            for batch in batches:
                for part, tokens, _ in parts_in(batch):
                    names = tokens.pairs()
                    bucket = names >> some.shift
                    names = np.unique(names[(bucket >= buckets[0]) & (bucket <= buckets[-1])])
                    steps = np.concatenate([np.empty(0, np.uint8), *(some.steps(names[i : i + LOOKUPS]) for i in range(0, len(names), LOOKUPS))])
                    yield pa.RecordBatch.from_arrays([pa.array([part], pa.int64()), pa.array([True]), pa.array([buckets[0]], pa.int32()), pa.array([len(steps)], pa.int32()), pa.array([_small(steps)], pa.binary())], ["part", "pairs", "bucket", "size", "counts"])

        out = saved(coded.mapInArrow(find, "part bigint, pairs boolean, bucket int, size int, counts binary"))
        shared.unpersist()
        return out

    for buckets in bucket_ranges(held, MOST_SENT_BYTES):
        answers = answers.unionByName(found_in(buckets))

    def look_up(table: pa.Table, answers: pa.Table) -> pa.Table:
        """For each text the counts of its words and the steps of its bigrams."""
        _, tokens, _ = next(parts_in(table))
        found, at = np.unique(tokens.pairs(), return_inverse=True)
        counts, steps = np.zeros(len(tokens.names), np.int64), np.zeros(len(found), np.uint8)
        goals = [(counts, bucket_edges(tokens.names, bits)), (steps, bucket_edges(found, bits))]
        for pairs, bucket, size, own in zip(*(answers.column(c).to_pylist() for c in ("pairs", "bucket", "size", "counts"))):
            goal, edges = goals[pairs]
            goal[edges[bucket] : edges[bucket] + size] = _whole(own, size, goal.dtype)
        own, steps = counts[tokens.ids], np.where((counts[tokens.ids] > 0) & (counts[tokens.before] > 0), steps[at], 0).astype(np.uint8)
        out = pa.table({c: table.column(c).combine_chunks().flatten() for c in carried})
        spans = [slice(a, a + n) for a, n in zip(tokens.starts.tolist(), tokens.lengths.tolist())]
        for name, values in (("n_tokens", tokens.lengths), ("own", [_small(own[x]) for x in spans]), ("steps", [_small(steps[x]) for x in spans])):
            out = out.append_column(name, pa.array(values))
        return out

    types = "".join(f"{f.name} {f.dataType.simpleString()}, " for f in kept)
    looked_up = saved(parts.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(look_up, f"{types}{flag} boolean, n_tokens bigint, own binary, steps binary"))

    def counted(batch: pa.RecordBatch):
        """First positions of the texts; counts of each token and its predecessor, and of the pair."""
        lengths = batch.column("n_tokens").to_numpy()
        own = np.concatenate([_whole(x, n, np.int64) for x, n in zip(batch.column("own").to_pylist(), lengths.tolist())])
        steps = np.concatenate([_whole(x, n, np.uint8) for x, n in zip(batch.column("steps").to_pylist(), lengths.tolist())])
        starts = np.cumsum(lengths) - lengths
        before = np.roll(own, 1)
        # A text's first word follows an end, and its last token is one.
        before[starts] = own[starts + lengths - 1]
        return starts, own, before, np.r_[0, STEPS][steps]

    def share(counts):
        return (counts + 0.5) / (words + 0.5 * (kinds + 1))

    def classes(before):
        return np.minimum(CLASSES - 1, np.ceil(np.log2(before + 1))).astype(np.int64)

    def weigh(batches):
        gains = np.zeros((CLASSES, len(WEIGHTS)))
        for batch in slices(batches):
            _, own, before, pairs = counted(batch)
            use = before > 1
            own, before, pairs = own[use] - 1, before[use] - 1, np.maximum(pairs[use] - 1, 0)
            group, plain, follows = classes(before), share(own), np.minimum(pairs / before, 1)
            gains += np.stack([np.bincount(group, np.log((1 - w) * plain + w * follows), CLASSES) for w in WEIGHTS], 1)
        yield pa.RecordBatch.from_arrays([pa.array(range(CLASSES), pa.int32()), *(pa.array(x) for x in gains.T)], ["class", *gain_names])

    gain_names = [f"gain{i}" for i in range(len(WEIGHTS))]
    weighed = looked_up.where(flag).select("n_tokens", "own", "steps").mapInArrow(weigh, "class int, " + ", ".join(f"{x} double" for x in gain_names))
    weights = np.zeros(CLASSES)
    for row in weighed.groupBy("class").agg(*[F.sum(x).alias(x) for x in gain_names]).collect():
        weights[row["class"]] = WEIGHTS[int(np.argmax([row[x] for x in gain_names]))]

    def score(batches):
        for batch in slices(batches):
            starts, own, before, pairs = counted(batch)
            plain = share(own)
            weight = np.where(before > 0, weights[classes(before)], 0)
            mixed = (1 - weight) * plain + weight * np.minimum(pairs / np.maximum(before, 1), 1)
            total = lambda x: np.add.reduceat(x, starts)
            results = {"n_known": total((own > 0).astype(np.int64)), "train_tokens": np.full(len(starts), words), "base_score": total(np.log10(plain)), "score": total(np.log10(mixed))}
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), batch.column("n_tokens"), *map(pa.array, results.values())], [*(f.name for f in kept), "n_tokens", *results])

    schema = ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in kept), "n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"])
    out = looked_up.mapInArrow(score, schema)
    return out.select(*[F.col(f"c{i}").alias(n) for i, n in enumerate(names) if n not in ("text", "learned from")], "n_tokens", "n_known", "train_tokens", "base_score", "score")


def text_log_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log10 probability, learned from four fifths of all documents."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    scores = language_model_scores(docs, id_remainder("doc_id", 5) != 1)
    return scores.select("doc_id", (id_remainder("doc_id", 5) == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
