"""Mixing sources to target weights, in blocks of words.

The words of a source form one stream, cut into blocks of fixed length. Each source gets as many
slots in the mixture as its target needs; every slot falls into one output shard by chance, so a
shard's counts per source are a multinomial draw whose totals meet the targets. A slot's number,
put through a pseudorandom permutation of the source's block numbers, says which block fills it:
no block comes twice before all have come once. Slots and blocks join by number, so a source with
a third of all words is spread like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from biaslab.llm.tables import WORD, parts_for, read, saved

BLOCK_WORDS = 32
SHARD_SLOTS = 4096
TASK_SLOTS = 1 << 17
SLICE_ROWS = 5000
ROUNDS = 8


def source_targets(sizes: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """Adds number (by source name, null last) and target to rows (source, source_size).

    Targets share `share` times all words by weight, the weights repeating over the numbers. None
    exceeds `most` times its source; what is cut is shared again. So all others stand at one level
    times their weight, and the level follows from running sums over sources in the order in which
    they meet their limit."""
    every = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod("number", F.lit(len(weights))) + 1).cast("int"))
    rows = sizes.withColumn("number", F.row_number().over(every) - 1).withColumn("weight", weight)
    rows = rows.withColumn("limit", most * F.col("source_size")).withColumn("full_at", F.col("limit") / F.col("weight"))
    order = Window.orderBy("full_at", "number")
    full = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(Window.partitionBy())
    rows = rows.withColumn("level", (share * total - full) / open_weight)
    level = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "number", "level"))).over(Window.partitionBy())["level"]
    # Without a level every source stands at its limit.
    return rows.withColumn("target", F.least("limit", F.coalesce(level * F.col("weight"), "limit"))).select("source", "source_size", "number", "target")


def permuted(index: Column, size: Column, seed: Column) -> Column:
    """A pseudorandom permutation of 0 to size - 1: in each round an index and its mirror image
    around a random centre change places or stay, by a hash that both share."""

    def turn(x, r):
        mirror = F.pmod(F.pmod(F.xxhash64(seed, r), size) - x, size)
        return F.when(F.xxhash64(seed, r, F.greatest(x, mirror)).bitwiseAND(F.lit(1)) == 1, mirror).otherwise(x)

    return F.aggregate(F.array(*[F.lit(r) for r in range(ROUNDS)]), index, turn)


def streamed(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, source, size, mark) with their start in the stream of their source."""
    rows = saved(docs)
    slices = parts_for(rows.count(), SLICE_ROWS)
    rows = rows.withColumn("slice", F.pmod("mark", F.lit(slices)).cast("int"))
    sizes = rows.groupBy("source", "slice").agg(F.sum("size").alias("words"))
    before = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(F.col("source").alias("s"), F.col("slice").alias("sl"), F.coalesce(F.sum("words").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("source", "slice").orderBy("mark", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("start", F.coalesce(F.sum("size").over(within), F.lit(0)))
    rows = rows.join(sizes, F.col("source").eqNullSafe(F.col("s")) & (F.col("slice") == F.col("sl")))
    return rows.withColumn("start", F.col("start") + F.col("before")).drop("s", "sl", "slice", "before")


def mixture(docs: DataFrame, weights: list[float], share: float, most: int) -> tuple[DataFrame, DataFrame]:
    """(documents, spans) of the mixture of `docs` (doc_id, source, text).

    documents: doc_id, source, size, mark (a hash of id and text), start, source_size, number and
    target, a row for each row of `docs`. spans: number, start, mark, doc_id, shard, pass, and the
    words `first` to `stop` of the document that one slot takes, counted from 0. A null text has no
    words, a null source is a source, and empty tables give empty results. Reruns agree."""
    text = F.coalesce("text", F.lit(""))
    docs = docs.select("doc_id", "source", F.regexp_count(text, F.lit(WORD)).cast("bigint").alias("size"), F.xxhash64("doc_id", text).alias("mark"))
    docs = streamed(docs)
    targets = source_targets(docs.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    targets = saved(targets)
    names = targets.select(F.col("source").alias("s"), "source_size", "number", "target")
    docs = saved(docs.join(names, F.col("source").eqNullSafe(F.col("s"))).drop("s"))

    blocks = F.ceil(F.col("source_size") / BLOCK_WORDS)
    slots = targets.where("source_size > 0").select("number", blocks.alias("blocks"), F.least(most * blocks, F.round(F.col("target") / F.col("source_size") * blocks)).cast("bigint").alias("slots"))
    total = slots.agg(F.sum("slots")).first()[0]
    shards = parts_for(total, SHARD_SLOTS)
    slots = slots.where("slots > 0").select("*", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("slots") - 1, F.lit(SHARD_SLOTS).cast("bigint"))).alias("from"))
    slots = slots.repartition(parts_for(total, TASK_SLOTS), "number", "from").select("number", "blocks", F.explode(F.sequence("from", F.least(F.col("from") + SHARD_SLOTS, "slots") - 1)).alias("slot"))
    turn = F.floor(F.col("slot") / F.col("blocks"))
    slots = slots.select("number", F.pmod(F.xxhash64("number", "slot"), F.lit(shards)).alias("shard"), turn.alias("pass"), permuted(F.pmod("slot", "blocks"), F.col("blocks"), F.xxhash64("number", turn)).alias("block"))

    stop = F.col("start") + F.col("size")
    parts = docs.where("size > 0").select("doc_id", "mark", "number", "start", "size", F.explode(F.sequence(F.floor(F.col("start") / BLOCK_WORDS), F.floor((stop - 1) / BLOCK_WORDS))).alias("block"))
    edge = F.col("block") * BLOCK_WORDS - F.col("start")
    parts = parts.select("doc_id", "mark", "number", "start", "block", F.greatest(edge, F.lit(0)).alias("first"), F.least(edge + BLOCK_WORDS, "size").alias("stop"))
    # Slots grow out of few rows, so their size must not be judged by those.
    return docs, parts.join(slots.hint("merge"), ["number", "block"]).drop("block")


def mixed_sizes(docs: DataFrame, weights: list[float] = (3, 1, 2), share: float = 1.5, most: int = 2) -> DataFrame:
    """Per document its size, its source's size and target, and the words the mixture takes."""
    rows, spans = mixture(docs, list(weights), share, most)
    # No two documents with words start at the same place of a stream.
    taken = spans.groupBy("number", "start").agg(F.sum(F.col("stop") - F.col("first")).alias("words"))
    none = F.when(F.col("size") > 0, F.col("start")).otherwise(-1 - F.pmod("mark", F.lit(1 << 40)))
    rows = rows.withColumn("start", none).join(taken, ["number", "start"], "left")
    return rows.select("doc_id", "size", "source_size", "target", F.coalesce("words", F.lit(0).cast("bigint")).alias("taken"))


def mixed_documents(docs: DataFrame, weights: list[float] = (3, 1, 2), share: float = 1.5, most: int = 2) -> DataFrame:
    """The mixture as documents with the columns of `docs`: one row per document and pass.

    A row holds the words that the pass takes from the document, with the white space behind each;
    a document taken whole keeps its text. `n_chars` follows the new text where there is such a
    column. Of rows equal in id and text one stands for all, which doubles none of their words."""
    _, spans = mixture(docs, list(weights), share, most)
    spans = spans.groupBy("mark", "pass").agg(F.array_sort(F.collect_list(F.struct("start", "first", "stop"))).alias("spans"), F.sum(F.col("stop") - F.col("first")).alias("words"))
    named = docs.toDF(*[f"c{i}" for i in range(len(docs.columns))])
    at = {name: f"c{i}" for i, name in enumerate(docs.columns)}
    named = named.withColumn("mark", F.xxhash64(at["doc_id"], F.coalesce(at["text"], F.lit("")))).dropDuplicates(["mark"])
    rows = named.join(spans, "mark")
    words = F.regexp_extract_all(F.col(at["text"]), F.lit(rf"{WORD}[\x20\x09-\x0D]*"), F.lit(0))
    whole = (F.size("spans") > 0) & (F.col("words") == F.regexp_count(at["text"], F.lit(WORD)))
    cut = F.array_join(F.flatten(F.transform("spans", lambda s: F.slice("w", (s["first"] + 1).cast("int"), (s["stop"] - s["first"]).cast("int")))), "")
    rows = rows.withColumn("w", F.when(~whole, words)).withColumn(at["text"], F.when(whole, F.col(at["text"])).otherwise(cut))
    if "n_chars" in at:
        rows = rows.withColumn(at["n_chars"], F.length(at["text"]).cast("bigint"))
    return rows.select(*[F.col(c).alias(n) for n, c in at.items()])


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document a mixture of all sources takes, with weights 3, 1, 2 in turn."""
    return mixed_sizes(read(spark, data_dir, "documents"))
