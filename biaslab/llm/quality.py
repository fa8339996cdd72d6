"""Text quality by a sparse ensemble of rules.

Boosted trees over plain statistics of a text are cut into their paths; each path is a rule, a
conjunction of comparisons. A lasso logistic regression keeps and weighs few of them. The rules
that stay are compiled to Spark column expressions, so scoring runs without Python.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from biaslab.llm.tables import id_remainder, read

Rule = tuple[tuple[str, bool, float], ...]


def text_statistics(docs: DataFrame, column: str = "text") -> DataFrame:
    """`docs` with `statistics` of the whole text, an array of one struct; null counts as empty."""
    text = F.coalesce(F.col(column), F.lit(""))
    without = lambda marks: F.length(text) - F.length(F.translate(text, marks, ""))
    size = lambda words: F.greatest(F.size(words), F.lit(1))

    def by_word(words: Column) -> Column:
        # Words equal to the one before them: the list compared with itself one place on.
        same = F.zip_with(F.slice(words, 2, size(words)), words, lambda a, b: a == b)
        return F.struct(size(words).alias("count"), F.size(F.array_distinct(words)).alias("distinct"), F.size(F.array_compact(F.array_remove(same, False))).alias("again"))

    # One-element arrays keep the list of words, and then the counts, from being made anew for
    # each expression that uses them.
    counts = F.transform(F.array(F.split(F.trim(text), r"\s+")), by_word)
    marks = F.struct(F.greatest(F.length(text), F.lit(1)).alias("chars"), without("#*$%&@^~=_<>{}[]\\/").alias("symbols"), without("|").alias("bars"), without("0123456789").alias("digits"), without(".,;:!?").alias("stops"), without("\n").alias("lines"))

    def rates(w: Column, m: Column) -> Column:
        return F.struct(
            F.log1p(w["count"]).alias("log_words"),
            (w["distinct"] / F.sqrt(w["count"])).alias("variety"),
            (w["again"] / w["count"]).alias("repeated_share"),
            (m["chars"] / w["count"]).alias("word_length"),
            (m["symbols"] / w["count"]).alias("symbol_rate"),
            (m["bars"] / w["count"]).alias("bar_rate"),
            (m["digits"] / m["chars"]).alias("digit_share"),
            (m["stops"] / w["count"]).alias("stop_rate"),
            (m["lines"] / w["count"]).alias("line_rate"),
        )

    return docs.withColumn("statistics", F.zip_with(counts, F.array(marks), rates))


def tree_rules(x: np.ndarray, target: np.ndarray, names: list[str], depth: int, least: int) -> tuple[list[Rule], np.ndarray]:
    """Paths of one least-squares regression tree, and the tree's fitted values."""
    rules, fitted = [], np.zeros(len(x))

    def grow(rows: np.ndarray, path: Rule) -> None:
        if path:
            rules.append(path)
        best = (1e-9, None, None)
        if len(path) < depth and len(rows) >= 2 * least:
            y = target[rows] - target[rows].mean()
            for j in range(x.shape[1]):
                order = np.argsort(x[rows, j], kind="stable")
                v, sums = x[rows[order], j], np.cumsum(y[order])[:-1]
                n = np.arange(1, len(rows))
                gain = np.where((v[1:] > v[:-1]) & (n >= least) & (len(rows) - n >= least), sums**2 * (1 / n + 1 / (len(rows) - n)), 0)
                if len(gain) and gain.max() > best[0]:
                    at = int(gain.argmax())
                    best = (gain[at], j, float((v[at] + v[at + 1]) / 2))
        if best[1] is None:
            fitted[rows] = target[rows].mean()
            return
        below = x[rows, best[1]] <= best[2]
        grow(rows[below], (*path, (names[best[1]], True, best[2])))
        grow(rows[~below], (*path, (names[best[1]], False, best[2])))

    grow(np.arange(len(x)), ())
    return rules, fitted


def holds(rule: Rule, x: np.ndarray, names: list[str]) -> np.ndarray:
    return reduce(np.logical_and, [(x[:, names.index(c)] <= cut) == below for c, below, cut in rule])


def fit_rules(x: np.ndarray, labels: np.ndarray, names: list[str], trees: int = 30, depth: int = 3, penalty: float = 2e-3) -> tuple[list[tuple[Rule, float]], float]:
    """(rules with their weights, intercept); all rules of weight zero are gone.

    The two classes weigh the same in training. One class only gives its constant."""
    if len(set(labels.tolist())) < 2:
        return [], 4.0 if len(labels) == 0 or labels[0] == 1 else -4.0
    rng = np.random.default_rng(1)
    rules, margin = [], np.zeros(len(x))
    for _ in range(trees):
        some = rng.permutation(len(x))[: max(20, len(x) // 2)]
        error = labels - 1 / (1 + np.exp(-margin))
        found, _ = tree_rules(x[some], error[some], names, depth, max(3, len(some) // 200))
        rules += found
        leaves = [r for r in found if not any(len(q) > len(r) and q[: len(r)] == r for q in found)]
        for leaf in leaves:
            own = holds(leaf, x, names)
            margin[own] += 2 * error[own].mean() if own.any() else 0
    rules = list(dict.fromkeys(rules))
    if not rules:
        return [], float(np.log(labels.mean() / (1 - labels.mean())))
    z = np.stack([holds(r, x, names) for r in rules], 1).astype(float)
    z, first = np.unique(z, axis=1, return_index=True)
    rules = [rules[i] for i in first]
    balance = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean())) / len(labels)
    step = 4 / np.linalg.norm((z * balance[:, None]).T @ np.c_[z, np.ones(len(z))], 2)
    weight, ahead, bias, bias_ahead = np.zeros(len(rules)), np.zeros(len(rules)), 0.0, 0.0
    for t in range(1, 1500):
        error = balance * (1 / (1 + np.exp(-(z @ ahead + bias_ahead))) - labels)
        new = ahead - step * (z.T @ error)
        new = np.sign(new) * np.maximum(np.abs(new) - step * penalty, 0)
        new_bias = bias_ahead - step * error.sum()
        ahead, bias_ahead = new + (t - 1) / (t + 2) * (new - weight), new_bias + (t - 1) / (t + 2) * (new_bias - bias)
        weight, bias = new, new_bias
    return [(r, float(w)) for r, w in zip(rules, weight) if w], float(bias)


def compiled(rules: list[tuple[Rule, float]], intercept: float) -> Column:
    """The score, 0 to 1, as an expression over the column `statistics`."""

    def score(s: Column) -> Column:
        total = F.lit(intercept)
        for rule, weight in rules:
            tests = [(s[c] <= cut) if below else (s[c] > cut) for c, below, cut in rule]
            total = total + F.when(reduce(Column.__and__, tests), F.lit(weight)).otherwise(0.0)
        return 1 / (1 + F.exp(-total))

    return F.transform("statistics", score)[0]


def quality_rules(docs: DataFrame, labels: DataFrame, most_rows: int = 8000) -> tuple[list[tuple[Rule, float]], float]:
    """Learns from documents whose crc32 of the id is not 1 modulo 3, at most `most_rows` of them,
    chosen by hash. Null labels and null ids take no part."""
    known = labels.where("quality is not null").select(F.col("doc_id").alias("labelled"), "quality").where(id_remainder("labelled", 3) != 1)
    chosen = known.orderBy(F.xxhash64("labelled"), "quality").limit(most_rows)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled"))
    # inline would add a filter on the statistics, which Spark then computes for all documents.
    rows = text_statistics(rows).select("labelled", "quality", F.inline_outer("statistics")).toPandas().sort_values("labelled")
    names = [c for c in rows.columns if c not in ("labelled", "quality")]
    return fit_rules(rows[names].to_numpy(float), rows["quality"].to_numpy(int), names)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality, learned from `labels.quality` outside the held-out fold."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    score = compiled(*quality_rules(docs, read(spark, data_dir, "labels")))
    scored = text_statistics(docs).select("doc_id", (id_remainder("doc_id", 3) == 1).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
