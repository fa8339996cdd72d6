"""Toxicity of texts by a small convolutional network over hashed word embeddings.

A word's embedding is the sum of the embeddings of its hash buckets: the word itself under two
hashes, and its first four and six letters, so that unseen forms of a known stem are recognised.
Filters one, two and three words wide run over the text, each keeps its greatest response, and a
logistic layer weighs them. Words enter the network only through a table of filter products, so a
text costs one lookup per word. The decision threshold is calibrated for each language, told from
the text's own function words, and then moved to 0.7 in the score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.functions import arrow_udf

from biaslab.llm.tables import id_remainder, read

BUCKETS = 1 << 20
SIZE = 8
FILTERS = 6
WIDTHS = (1, 2, 3)
LEAST_TEXTS = 3
CHANCE = 20
DECISION = 0.7
#: Frequent function words that tell the languages apart.
FUNCTION_WORDS = {
    "en": "the of and to in is that for with was are this from",
    "de": "der die und das den von zu mit sich des auf für ist nicht ein",
    "fr": "le les et des est une du un dans que pour qui sur au pas avec",
    "es": "el los y las del se por con una su para es no lo como",
}
_PUNCTUATION = ".,;:!?\"'()[]{}«»„“”|*#%&$-_"


def word_buckets(word: str) -> list[int]:
    hashed = xxhash.xxh64_intdigest(word)
    stems = [xxhash.xxh64_intdigest(word[:n], n) % BUCKETS for n in (4, 6)]
    return [hashed % BUCKETS, (hashed >> 32) % BUCKETS, *stems]


class Words(dict):
    """Numbers for tokens. 0 stands for all words without a known bucket, then come the function
    words of each language in turn, then all others. `known` None takes every bucket as known."""

    def __init__(self, known: np.ndarray | None, most: int = 1_000_000):
        super().__init__()
        self.known = None if known is None else set(np.flatnonzero(known).tolist())
        self.most = most
        self.start()

    def start(self) -> None:
        self.clear()
        self.buckets: list[list[int]] = [[0] * 4]
        self.active, self.language = [False], [len(FUNCTION_WORDS)]
        for language, words in enumerate(FUNCTION_WORDS.values()):
            for word in words.split():
                self[word] = self._add(word, language)

    def _add(self, word: str, language: int) -> int:
        buckets = word_buckets(word)
        self.buckets.append(buckets)
        self.active.append(self.known is None or not self.known.isdisjoint(buckets))
        self.language.append(language)
        return len(self.buckets) - 1

    def __missing__(self, token: str) -> int:
        word = token.strip(_PUNCTUATION)
        at = 0
        if word and (self.known is None or not self.known.isdisjoint(word_buckets(word))):
            at = self[word] if word != token else self._add(word, len(FUNCTION_WORDS))
        self[token] = at
        return at

    def read(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(word numbers, first position of each text, language of each text).

        Three empty places close each text, so that every filter has a place even in an empty one.
        Places further than a filter's width from any known word respond like those, so they go."""
        if len(self) > self.most:
            self.start()
        split = [text.lower().split() for text in texts]
        lengths = np.array([len(words) + 3 for words in split])
        ids = np.zeros(lengths.sum(), np.int64)
        starts = np.cumsum(lengths) - lengths
        for first, words in zip(starts.tolist(), split):
            ids[first : first + len(words)] = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        text = np.repeat(np.arange(len(texts)), lengths)
        kinds = len(FUNCTION_WORDS) + 1
        counts = np.bincount(text * kinds + np.array(self.language)[ids], minlength=len(texts) * kinds).reshape(-1, kinds)[:, :-1]
        languages = np.where(counts.any(1), counts.argmax(1), kinds - 1)
        near = np.array(self.active)[ids]
        ids *= near
        for _ in range(2):
            near[:-1] |= near[1:]
            near[1:] |= near[:-1]
        near[(starts + lengths)[:, None] - [1, 2, 3]] = True
        kept = np.bincount(text[near], minlength=len(texts))
        return ids[near], np.cumsum(kept) - kept, languages


def responses(products: np.ndarray, ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The greatest response of each filter in each text, and its position.

    products: for each word number, its product with every place of every filter."""
    best, at = [], []
    column = 0
    for width in WIDTHS:
        total = np.zeros((len(ids), FILTERS), np.float32)
        for place in range(width):
            part = products[:, column : column + FILTERS][ids[place:]]
            total[: len(part)] += part
            column += FILTERS
        top = np.maximum.reduceat(total, starts, axis=0)
        best.append(top)
        text = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(ids)]))
        where, which = np.nonzero(total == top[text])
        first = np.zeros((len(starts), FILTERS), np.int64)
        first[text[where[::-1]], which[::-1]] = where[::-1]
        at.append(first)
    return np.concatenate(best, 1), np.concatenate(at, 1)


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values; by sorting, which beats hashing for many millions of numbers."""
    values = np.sort(values)
    return values[np.r_[True, values[1:] != values[:-1]][: len(values)]]


def telling_buckets(texts: list[str], labels: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(whether known, log odds of toxic texts, number of texts) of every bucket.

    A bucket is known if its texts are toxic so much more often than all texts that chance would
    explain few of as many buckets."""
    words = Words(None)
    words.most = 1 << 60
    ids, starts, _ = words.read(texts)
    text = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(ids)]))
    pairs = distinct(text * len(words.buckets) + ids)
    text, ids = np.divmod(pairs[pairs % len(words.buckets) > 0], len(words.buckets))
    pairs = distinct((text[:, None] * BUCKETS + np.array(words.buckets)[ids]).ravel())
    text, bucket = np.divmod(pairs, BUCKETS)
    seen = np.bincount(bucket, minlength=BUCKETS)
    toxic = np.bincount(bucket, labels[text], minlength=BUCKETS)
    base = (labels.sum() + 0.5) / (len(labels) + 1)
    share = np.clip(toxic / np.maximum(seen, 1), 1e-9, 1 - 1e-9)
    surprise = seen * (share * np.log(share / base) + (1 - share) * np.log((1 - share) / (1 - base)))
    known = (share > base) & (seen >= LEAST_TEXTS) & (surprise > np.log(max(1, (seen >= LEAST_TEXTS).sum()) / CHANCE))
    positive, negative = labels.sum(), len(labels) - labels.sum()
    odds = np.log((toxic + 0.2) / (positive + 0.4)) - np.log((seen - toxic + 0.2) / (negative + 0.4))
    return known, odds, seen


def train(texts: list[str], labels: np.ndarray, steps: int = 30, rate: float = 0.05) -> dict[str, np.ndarray]:
    """Fits embeddings, filters and output weights by Adam on all texts at once.

    Only buckets whose share of toxic texts is telling have an embedding, all others stay at zero.
    It starts from that share, so that training starts from a sensible filter."""
    rng = np.random.default_rng(10)
    known, odds, seen = telling_buckets(texts, labels)
    positive, negative = max(1, labels.sum()), max(1, (1 - labels).sum())
    words = Words(known)
    ids, starts, languages = words.read(texts)
    buckets = np.array(words.buckets)
    slots = np.cumsum(known) * known
    table = slots[buckets]
    size = int(known.sum()) + 1
    embedding = rng.normal(0, 0.02, (size, SIZE)).astype(np.float32)
    embedding[1:, 0] = (np.maximum(odds, 0) * (1 - 1 / np.sqrt(seen + 1)))[known] / 4
    embedding[0] = 0
    places = sum(WIDTHS)
    filters = rng.normal(0, 0.1, (SIZE, places * FILTERS)).astype(np.float32)
    filters[0] = np.abs(filters[0]) + 0.5
    out = np.r_[np.full(len(WIDTHS) * FILTERS, 0.3), -2.0].astype(np.float32)
    weights = np.where(labels == 1, len(labels) / (2 * positive), len(labels) / (2 * negative)) / len(labels)
    values = [embedding, filters, out]
    moments = [(np.zeros_like(v), np.zeros_like(v)) for v in values]
    columns = np.concatenate([[(sum(WIDTHS[:i]) + p) * FILTERS + np.arange(FILTERS) for p in range(w)] for i, w in enumerate(WIDTHS)])
    for step in range(1, steps + 1):
        vectors = embedding[table].sum(1)
        pooled, at = responses(vectors @ filters, ids, starts)
        error = (1 / (1 + np.exp(-(pooled @ out[:-1] + out[-1]))) - labels) * weights
        slopes = [np.zeros_like(embedding), np.zeros_like(filters), np.r_[pooled.T @ error, error.sum()]]
        row = 0
        for i, width in enumerate(WIDTHS):
            own = slice(i * FILTERS, (i + 1) * FILTERS)
            push = error[:, None] * out[:-1][own]
            for place in range(width):
                word = ids[at[:, own] + place]
                column = columns[row]
                slopes[1][:, column] += np.einsum("nf,nfd->df", push, vectors[word])
                change = push[:, :, None] * filters[:, column].T[None]
                for k in range(table.shape[1]):
                    # Slot 0 stands for no embedding and learns nothing.
                    slot = table[word, k]
                    np.add.at(slopes[0], slot[slot > 0], change[slot > 0])
                row += 1
        slopes[0] += 1e-5 * embedding
        for value, slope, (m, v) in zip(values, slopes, moments):
            m += 0.1 * (slope - m)
            v += 0.01 * (slope * slope - v)
            value -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)
    model = {"known": known, "embedding": embedding, "filters": filters, "out": out, "thresholds": np.zeros(len(FUNCTION_WORDS) + 1)}
    raw = Scorer(model).raw(texts)[0]
    common = best_threshold(raw, labels)
    for language in range(len(FUNCTION_WORDS) + 1):
        own = languages == language
        # Few toxic texts say little about their language's threshold; the common one weighs in.
        trust = labels[own].sum() / (labels[own].sum() + 10)
        model["thresholds"][language] = common + trust * (best_threshold(raw[own], labels[own]) - common) if 0 < labels[own].sum() < own.sum() else common
    return model


def best_threshold(raw: np.ndarray, labels: np.ndarray) -> float:
    """The middle of the widest gap among cuts with the fewest errors."""
    if not 0 < labels.sum() < len(labels):
        return 0.0
    order = np.argsort(raw)
    x, y = raw[order], labels[order]
    errors = np.cumsum(y)[:-1] + (1 - y).sum() - np.cumsum(1 - y)[:-1]
    gaps = np.where(errors == errors.min(), np.diff(x), -1)
    return float((x[gaps.argmax()] + x[gaps.argmax() + 1]) / 2)


class Scorer:
    def __init__(self, model: dict[str, np.ndarray]):
        self.model, self.words = model, Words(model["known"])
        self.slots = np.cumsum(model["known"]) * model["known"]

    def raw(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """What the logistic layer says before any threshold, and each text's language."""
        ids, starts, languages = self.words.read(texts)
        vectors = self.model["embedding"][self.slots[np.array(self.words.buckets)[ids]]].sum(1)
        pooled, _ = responses(vectors @ self.model["filters"], np.arange(len(ids)), starts)
        return pooled @ self.model["out"][:-1] + self.model["out"][-1], languages

    def score(self, texts: list[str]) -> np.ndarray:
        raw, languages = self.raw(texts)
        moved = raw - self.model["thresholds"][languages] + np.log(DECISION / (1 - DECISION))
        return 1 / (1 + np.exp(-np.clip(moved.astype(np.float64), -500, 500)))


def toxicity_model(docs: DataFrame, labels: DataFrame, most_rows: int = 4000) -> dict[str, np.ndarray]:
    """Trains on documents whose crc32 of the id is not 1 modulo 3, at most `most_rows` of them,
    chosen by hash. Equal texts count once; null labels and null ids take no part."""
    known = labels.where("toxic is not null").select(F.col("doc_id").alias("labelled"), "toxic").where(id_remainder("labelled", 3) != 1)
    chosen = known.orderBy(F.xxhash64("labelled"), "toxic").limit(most_rows)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled")).select(F.coalesce("text", F.lit("")).alias("text"), "toxic").toPandas()
    rows = rows.drop_duplicates("text").sort_values("text")
    if rows.empty:
        rows.loc[0] = ["", 0]
    return train(rows["text"].tolist(), rows["toxic"].to_numpy(np.int64))


def toxicity_of(spark: SparkSession, column, model: dict[str, np.ndarray]):
    """The toxicity of a text column, 0 to 1; texts from 0.7 on count as toxic. Null is empty."""
    shared = spark.sparkContext.broadcast(model)
    scorers: list[Scorer] = []

    @arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        if not scorers:
            scorers.append(Scorer(shared.value))
        values = texts.to_pylist()
        out = [scorers[0].score([x or "" for x in values[i : i + 200]]) for i in range(0, len(values), 200)]
        return pa.array(np.concatenate(out) if out else np.empty(0), pa.float64())

    return scored(column)


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents of `docs` that count as clean, the model learned from their own labelled part."""
    return docs.where(toxicity_of(docs.sparkSession, F.col("text"), toxicity_model(docs, labels)) < DECISION)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, learned from `labels.toxic` outside the held-out fold."""
    docs = read(spark, data_dir, "documents")
    model = toxicity_model(docs, read(spark, data_dir, "labels"))
    scored = docs.select("doc_id", (id_remainder("doc_id", 3) == 1).alias("held_out"), toxicity_of(spark, F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= DECISION).cast("int"))
