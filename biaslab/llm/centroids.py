"""K-means of whole-number vectors with the dimensions dealt over tasks, in exact arithmetic.

Vectors are cut into tiles: one group of vectors by one shard of dimensions. A task that holds a
tile knows only its shard's slice of the centroids. It computes the squared distances over these
dimensions; the distances of a group are added over its shards, and the least sum names the
nearest centroid. The answers, one number for each vector, go back to the tiles, which sum their
own dimensions for each centroid. Tiles are dealt once and never move again; the driver holds the
centroids alone.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from biaslab.llm.exchange import packed, unpacked
from biaslab.llm.tables import read, saved
from biaslab.llm.vectors import matrix, whole_vectors

SHARD_WIDTH = 32


def _tiles(vectors: DataFrame, width: int) -> DataFrame:
    """(shard, piece, ids, data): every batch of vectors cut by dimensions; the first shard has the ids."""

    def cut(batches):
        for number, batch in enumerate(batches):
            x = matrix(batch.column("vector"))
            if not len(x):
                continue
            if x.shape[1] * (2.0 * np.abs(x).max()) ** 2 >= 2.0**63:
                raise ValueError("components are too large for squared distances of 64 bits")
            shards = range(-(-x.shape[1] // width))
            none = pa.array([None] * (len(shards) - 1), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_pydict({
                "shard": pa.array(shards, pa.int32()),
                "piece": pa.array([(TaskContext.get().partitionId() << 32) + number] * len(shards), pa.int64()),
                "ids": pa.concat_arrays([pa.array([batch.column("vec_id").to_pylist()], pa.list_(pa.int64())), none]),
                "data": pa.array([x[:, s * width : (s + 1) * width].astype("<i4").tobytes() for s in shards], pa.binary()),
            })

    tiles = vectors.mapInArrow(cut, "shard int, piece long, ids array<long>, data binary")
    partitions = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return saved(tiles.repartition(partitions, "shard", "piece"))


def squared_distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Exact squared distances of each row of `x` to each centre."""
    most = max(np.abs(x).max(), np.abs(centres).max())
    # Doubles hold whole numbers below 2**53 exactly, and multiply much faster.
    kind = np.float64 if x.shape[1] * (2.0 * most) ** 2 < 2.0**53 else np.int64
    x, centres = x.astype(kind), centres.astype(kind)
    return ((x * x).sum(1)[:, None] - 2 * (x @ centres.T) + (centres * centres).sum(1)).astype(np.int64)


def _nearest(tiles: DataFrame, centres: np.ndarray, width: int) -> DataFrame:
    """(piece, cluster, distance): each vector's nearest centroid, in the order of the piece."""

    def partial(table: pa.Table) -> pa.Table:
        shard = table.column("shard")[0].as_py()
        own = centres[:, shard * width : (shard + 1) * width]
        x = np.frombuffer(table.column("data")[0].as_py(), "<i4").reshape(-1, own.shape[1]).astype(np.int64)
        return pa.table({"piece": table.column("piece"), "distances": pa.array([packed(squared_distances(x, own).ravel())], pa.binary())})

    def least(table: pa.Table) -> pa.Table:
        total = sum(unpacked(d).astype(np.int64) for d in table.column("distances").to_pylist()).reshape(-1, len(centres))
        return pa.table({
            "piece": table.column("piece")[:1],
            "cluster": pa.array([total.argmin(1)], pa.list_(pa.int32())),
            "distance": pa.array([total.min(1)], pa.list_(pa.int64())),
        })

    parts = tiles.groupBy("shard", "piece").applyInArrow(partial, "piece long, distances binary")
    return parts.groupBy("piece").applyInArrow(least, "piece long, cluster array<int>, distance array<long>")


def _moved(tiles: DataFrame, nearest: DataFrame, centres: np.ndarray, width: int) -> np.ndarray:
    """The centroids at the floor of their vectors' mean; those without vectors stay."""

    def sums(tile: pa.Table, answer: pa.Table) -> pa.Table:
        shard = tile.column("shard")[0].as_py()
        cluster = answer.column("cluster").combine_chunks().flatten().to_numpy()
        x = np.frombuffer(tile.column("data")[0].as_py(), "<i4").reshape(len(cluster), -1)
        order = np.argsort(cluster, kind="stable")
        found, first = np.unique(cluster[order], return_index=True)
        total = np.add.reduceat(x[order].astype(np.int64), first, axis=0)
        return pa.table({
            "cluster": pa.array(np.repeat(found, x.shape[1]), pa.int32()),
            "dimension": pa.array(np.tile(np.arange(x.shape[1]) + shard * width, len(found)), pa.int32()),
            "total": pa.array(total.ravel(), pa.int64()),
            "n": pa.array(np.repeat(np.diff(np.r_[first, len(cluster)]), x.shape[1]), pa.int64()),
        })

    shards = -(-centres.shape[1] // width)
    answers = nearest.select("piece", "cluster", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))
    rows = tiles.groupBy("shard", "piece").cogroup(answers.groupBy("shard", "piece")).applyInArrow(sums, "cluster int, dimension int, total long, n long")
    new = centres.copy()
    # One row for each component of a centroid.
    for r in rows.groupBy("cluster", "dimension").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect():
        new[r["cluster"], r["dimension"]] = r["total"] // r["n"]
    return new


def centroid_clusters(vectors: DataFrame, starts: np.ndarray, rounds: int, width: int = SHARD_WIDTH) -> tuple[DataFrame, np.ndarray]:
    """((vec_id, cluster, distance), centroids) after `rounds` rounds of Lloyd's algorithm.

    `vectors` has vec_id and vector, whole numbers as long as the rows of `starts`; vectors of
    another length are left out. The nearest centroid has the least squared distance, equal ones
    go to the smaller number. Repeated rows count each time and null ids are kept. Without vectors
    or without centroids the result is empty.
    """
    if not len(starts):
        return vectors.where("false").selectExpr("vec_id", "0 as cluster", "0L as distance"), starts
    tiles = _tiles(vectors.where(F.size("vector") == starts.shape[1]).select("vec_id", "vector"), width)
    centres = starts
    for _ in range(rounds):
        centres = _moved(tiles, _nearest(tiles, centres, width), centres, width)
    ids = tiles.where("shard = 0").select("piece", "ids")
    rows = _nearest(tiles, centres, width).join(ids, "piece").select(F.inline(F.arrays_zip("ids", "cluster", "distance")))
    return saved(rows.toDF("vec_id", "cluster", "distance")), centres


def first_by_hash(vectors: DataFrame, count: int, seed: int) -> np.ndarray:
    """The `count` vectors whose ids have the smallest SHA-256 of 'seed:id', as starting centroids."""
    name = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.where("vec_id is not null").select(name.alias("name"), "vector").orderBy("name", "vector").limit(count).collect()
    return np.array([r["vector"] for r in rows], np.int64)


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every embedding after five rounds from 40 starting vectors."""
    vectors = whole_vectors(read(spark, data_dir, "embeddings"), 256).where(F.size("vector") == 64)
    rows, centres = centroid_clusters(vectors, first_by_hash(vectors, 40, seed=2), rounds=5)
    names = [(i, hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest()) for i, c in enumerate(centres)]
    names = spark.createDataFrame(names, "cluster int, centroid_sha256 string")
    sums = rows.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    sums = sums.crossJoin(F.broadcast(sums.agg(F.sum("cluster_inertia").alias("inertia")))).join(names, "cluster")
    # At most one row for each centroid.
    return rows.join(F.broadcast(sums), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
