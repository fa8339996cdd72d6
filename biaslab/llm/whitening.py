"""Whitening of embeddings with an exact covariance, from bit-sliced cross-products.

Each dimension is shifted to start at zero and cut into bit planes; one plane of many vectors
is packed into 64-bit words. The number of bits that two planes share, weighted by their
powers of two, adds up to the exact cross-product of two dimensions. Sums are centred as whole
numbers of any size, and only the finished covariance becomes floating point.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from biaslab.llm.tables import read, saved
from biaslab.llm.vectors import matrix, whole_vectors

CHUNK_ROWS = 1 << 13
WHOLE = pa.decimal128(38, 0)


def cross_products(x: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Exact sums over the rows of `x` of the products of every two columns.

    `x` holds whole numbers from 0; column d fits into `bits[d]` bits, at least one."""
    planes = np.concatenate([(x[:, d] >> np.arange(b)[:, None]) & 1 for d, b in enumerate(bits)]).astype(bool)
    words = np.packbits(np.pad(planes, ((0, 0), (0, -len(x) % 64))), axis=1).view(np.uint64)
    shared = np.array([np.bitwise_count(words & plane).sum(1, dtype=np.int64) for plane in words])
    weight = np.concatenate([1 << np.arange(b) for b in bits])
    if 2 * max(bits) + len(x).bit_length() > 62:
        shared, weight = shared.astype(object), weight.astype(object)
    starts = np.r_[0, np.cumsum(bits)[:-1]]
    return np.add.reduceat(np.add.reduceat(shared * weight * weight[:, None], starts, 0), starts, 1)


def column_ranges(vectors: DataFrame) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """(number of vectors, least, greatest and sum of each dimension)."""

    def ranges(batches):
        for x in (matrix(b.column("vector")) for b in batches):
            if len(x):
                yield pa.RecordBatch.from_pydict({"d": np.arange(x.shape[1], dtype=np.int32), "lo": x.min(0), "hi": x.max(0), "s": x.sum(0), "n": np.full(x.shape[1], len(x))})

    rows = vectors.select("vector").mapInArrow(ranges, "d int, lo long, hi long, s long, n long").groupBy("d")
    found = rows.agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"), F.sum(F.col("s").cast("decimal(38,0)")).alias("s"), F.sum("n").alias("n"))
    found = sorted(found.collect())
    return found[0]["n"] if found else 0, *(np.array([int(r[c]) for r in found], kind) for c, kind in (("lo", np.int64), ("hi", np.int64), ("s", object)))


def exact_covariance(vectors: DataFrame, n: int, low: np.ndarray, high: np.ndarray, total: np.ndarray) -> np.ndarray:
    """The covariance with divisor n; each entry is the exact value rounded once."""
    bits = np.array([max(1, int(r).bit_length()) for r in high - low])

    def scatter(batches):
        found = np.zeros((len(bits), len(bits)), object)
        for x in (matrix(b.column("vector")) for b in batches):
            for at in range(0, len(x), CHUNK_ROWS):
                found += cross_products(x[at : at + CHUNK_ROWS] - low, bits)
        i, j = np.triu_indices(len(bits))
        yield pa.RecordBatch.from_pydict({"i": pa.array(i, pa.int32()), "j": pa.array(j, pa.int32()), "product": pa.array([int(p) for p in found[i, j]], WHOLE)})

    rows = vectors.select("vector").mapInArrow(scatter, "i int, j int, product decimal(38,0)")
    shifted = total - n * low.astype(object)
    out = np.empty((len(bits), len(bits)))
    # One row for each pair of dimensions.
    for i, j, product in rows.groupBy("i", "j").agg(F.sum("product")).collect():
        out[i, j] = out[j, i] = (n * int(product) - shifted[i] * shifted[j]) / (n * n)
    return out


def whiten(vectors: DataFrame, components: int) -> DataFrame:
    """Every vector on the leading components of the distinct vectors, scaled to unit variance.

    `vectors` has vec_id and vector, whole numbers. Of several lengths the most frequent counts
    (of equally frequent ones the least), and rows of another length are left out. Each distinct
    vector counts once in all statistics; repeated rows and null ids are kept in the result.
    Returns for each vector and component, from 1: `n` distinct vectors; `deviation`, the squared
    distance of n times the vector to the sum of all (null beyond 64 bits); `whitened`, null for a
    component without variance; `explained`, the component's share of the variance; and
    `identity_error`, the largest departure of the whitened covariance from the identity.
    """
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double"
    lengths = vectors.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], schema + ", identity_error double")
    vectors = vectors.where(F.size("vector") == lengths["length"])
    distinct = saved(vectors.select("vector").distinct())
    n, low, high, total = column_ranges(distinct)
    covariance = exact_covariance(distinct, n, low, high, total)
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    varies = values > np.finfo(float).eps * len(covariance) * max(values[0], 0)
    explained = values / covariance.trace() if varies.any() else np.full(len(values), np.nan)
    scaled = axes[:, varies] / np.sqrt(values[varies])
    mean = np.array([s / n for s in total])

    def spread(batches):
        found = np.zeros((scaled.shape[1],) * 2)
        for x in (matrix(b.column("vector")) for b in batches):
            if len(x):
                w = (x - mean) @ scaled
                found += w.T @ w
        i, j = np.indices(found.shape).reshape(2, -1)
        yield pa.RecordBatch.from_pydict({"i": pa.array(i, pa.int32()), "j": pa.array(j, pa.int32()), "s": pa.array(found.ravel(), pa.float64())})

    rows = distinct.mapInArrow(spread, "i int, j int, s double").groupBy("i", "j").agg((F.sum("s") / n).alias("v"))
    error = rows.agg(F.max(F.abs(F.col("v") - (F.col("i") == F.col("j")).cast("double")))).first()[0]

    squares = int((total * total).sum())
    upper, lower = ((total >> 24).astype(np.int64), (total & (1 << 24) - 1).astype(np.int64))

    def project(batches):
        for batch in batches:
            x = matrix(batch.column("vector"))
            if not len(x):
                continue
            out = np.full((len(x), len(values)), np.nan)
            out[:, varies] = (x - mean) @ scaled
            along = ((x @ upper).astype(object) << 24) + (x @ lower)
            far = n * n * (x * x).sum(1).astype(object) - 2 * n * along + squares
            far = pa.array([f if f < 1 << 63 else None for f in far.tolist()], pa.int64())
            each = np.repeat(np.arange(len(x)), len(values))
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch.column("vec_id").take(pa.array(each)),
                "component": pa.array(np.tile(np.arange(len(values)) + 1, len(x)), pa.int32()),
                "n": pa.array(np.full(len(each), n), pa.int64()),
                "deviation": far.take(pa.array(each)),
                "whitened": pa.array(out.ravel(), pa.float64(), from_pandas=True),
                "explained": pa.array(np.tile(explained, len(x)), pa.float64(), from_pandas=True),
            })

    return vectors.select("vec_id", "vector").mapInArrow(project, schema).withColumn("identity_error", F.lit(error).cast("double"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings on their four leading components."""
    return whiten(whole_vectors(read(spark, data_dir, "embeddings"), 256), components=4)
