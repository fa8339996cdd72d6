"""Exact search for the vectors with the largest inner products, by KD-trees over shards.

Each shard of vectors is split at medians into leaves with tight bounding boxes. A box bounds the
inner product of a query with anything inside. A query visits the leaves of a shard from the best
bound down and stops once no bound reaches its k-th best score. It first searches one shard; the
score found there goes with it to all others, so most of their leaves are never opened."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from biaslab.llm.tables import parts_for, read, saved

SHARD_ROWS = 16_384
LEAF_ROWS = 512
# Queries that visit a shard in one task, and those that a task answers at a time.
QUERY_ROWS = 65_536
TOGETHER = 4_096


def split(points: np.ndarray) -> list[np.ndarray]:
    """Row numbers of each leaf; every split is at the median of the widest dimension."""
    done, open_ = [], [np.arange(len(points))]
    while open_:
        rows = open_.pop()
        if len(rows) <= LEAF_ROWS:
            done.append(rows)
            continue
        widest = np.ptp(points[rows], axis=0).argmax()
        order = rows[np.argpartition(points[rows, widest], len(rows) // 2)]
        open_ += [order[: len(rows) // 2], order[len(rows) // 2 :]]
    return done


class Leaves:
    """The leaves of a shard's tree: a tight box, the ids and the vectors of each."""

    def __init__(self, low: np.ndarray, high: np.ndarray, ids: list[np.ndarray], points: list[np.ndarray]):
        self.low, self.high, self.ids, self.points = low, high, ids, points

    def search(self, queries: np.ndarray, own: np.ndarray, least: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(scores, ids) of each query's k best points with a score of at least `least`, the best first
        and equal scores by id; missing ones have score -inf. `own` is the id that a query leaves out."""
        bounds = np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T
        order = np.argsort(-bounds, axis=1)
        scores, found = np.full((len(queries), k), -np.inf), np.full((len(queries), k), np.iinfo(np.int64).max)
        for turn in range(len(self.ids)):
            leaf = order[:, turn]
            reach = np.maximum(scores[:, -1], least)
            open_ = np.flatnonzero(bounds[np.arange(len(queries)), leaf] >= reach)
            if not len(open_):
                break
            for box in np.unique(leaf[open_]):
                some, ids = open_[leaf[open_] == box], self.ids[box]
                new = queries[some] @ self.points[box].T
                new[(ids[None, :] == own[some][:, None]) | (new < reach[some][:, None])] = -np.inf
                every = np.concatenate([scores[some], new], 1)
                names = np.concatenate([found[some], np.broadcast_to(ids, new.shape)], 1)
                # Only what reaches the k-th score can enter; that keeps the exact ordering short.
                best = np.lexsort((names, -every), axis=1)[:, :k]
                scores[some], found[some] = np.take_along_axis(every, best, 1), np.take_along_axis(names, best, 1)
        return scores, found


def _matrix(table: pa.Table, column: str) -> np.ndarray:
    values = table.column(column).combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(values), -1)


def _lists(rows: list[np.ndarray]) -> pa.Array:
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, rows)], dtype=np.int32), np.concatenate(rows))


TREE = "length int, shard int, low array<double>, high array<double>, ids array<bigint>, vectors array<double>"


def tree(shard: pa.Table) -> pa.Table:
    """One row for each leaf of the shard's tree."""
    points, ids = _matrix(shard, "vector"), shard.column("vec_id").to_numpy()
    boxes = split(points)
    columns = [[points[b].min(0) for b in boxes], [points[b].max(0) for b in boxes], [ids[b] for b in boxes], [points[b].ravel() for b in boxes]]
    same = [shard.column(c).combine_chunks()[:1].take(pa.array([0] * len(boxes))) for c in ("length", "shard")]
    return pa.table([*same, *map(_lists, columns)], names=["length", "shard", "low", "high", "ids", "vectors"])


def read_tree(table: pa.Table) -> Leaves:
    low = _matrix(table, "low")
    ids = [x.values.to_numpy() for x in table.column("ids")]
    return Leaves(low, _matrix(table, "high"), ids, [x.values.to_numpy().reshape(-1, low.shape[1]) for x in table.column("vectors")])


def largest_products(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score) for rows (vec_id, vector) of whole numbers.

    Every row but the query itself is a candidate; vectors of another length are none. Rows with a
    null id, a null or empty vector take no part. Of rows with a repeated id none answers the
    others. Products are exact up to 2**53.

    The tree of each shard is built and written once. Queries then go to all shards, in blocks of QUERY_ROWS."""
    rows = vectors.where("vec_id is not null and size(vector) > 0").select("vec_id", "vector", F.size("vector").alias("length"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    total, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    shards, blocks = parts_for(total, SHARD_ROWS), parts_for(asking, QUERY_ROWS)
    rows = rows.withColumn("shard", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(shards)).cast("int"))
    trees = saved(rows.select("length", "shard", "vec_id", "vector").groupBy("length", "shard").applyInArrow(tree, TREE))
    trees = trees.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    keys = ["length", "shard", "block"]

    def answer(leaves: pa.Table, queries: pa.Table) -> pa.Table:
        parts = [pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.int64())})]
        if leaves.num_rows and queries.num_rows:
            shard = read_tree(leaves)
            for at in range(0, queries.num_rows, TOGETHER):
                some = queries.slice(at, TOGETHER)
                own = some.column("vec_id").to_numpy()
                scores, found = shard.search(_matrix(some, "vector"), own, some.column("least").to_numpy(), k)
                real = np.isfinite(scores)
                parts.append(pa.table({"query_id": np.repeat(own, k).reshape(-1, k)[real], "vec_id": found[real], "score": scores[real].astype(np.int64)}))
        return pa.concat_tables(parts)

    def searched(queries: DataFrame) -> DataFrame:
        queries = queries.select(*[F.col(c).alias(c) for c in queries.columns])
        return trees.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInArrow(answer, "query_id bigint, vec_id bigint, score bigint")

    queries = rows.where("asks").dropDuplicates(["vec_id"]).withColumn("least", F.lit(float("-inf")))
    queries = queries.withColumn("block", F.pmod(F.xxhash64("vec_id", F.lit(2)), F.lit(blocks)).cast("int"))
    first = saved(searched(queries))
    if shards > 1:
        reached = first.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("kth"))
        others = queries.join(reached, F.col("vec_id") == F.col("query_id"), "left")
        others = others.withColumn("least", F.coalesce(F.col("kth").cast("double"), "least")).withColumn("home", F.col("shard"))
        others = others.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).where("shard != home").select(*queries.columns)
        first = first.union(searched(others))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return first.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 largest inner products of every vector whose id is divisible by 20, on a grid of 1/64."""
    rows = read(spark, data_dir, "embeddings")
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(whole).select("vec_id", F.transform("embedding", lambda x: F.floor(64 * x.cast("double"))).alias("vector"))
    return largest_products(rows, F.col("vec_id") % 20 == 0, 20)
