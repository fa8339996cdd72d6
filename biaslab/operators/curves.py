"""One-predictor curves through (x, y) points: straight line, k nearest neighbours, local line.

Points and query values may carry group columns (a bootstrap replicate, a series), so
one job fits many curves at once. No step pairs every point with every other: the
nearest-neighbour fit looks only at the k distinct values on each side of a query,
found by exact ranks and an equi-join on rank.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from biaslab.operators.loess import loess_fit
from biaslab.operators.ranking import running_count
from biaslab.workspace import written

__all__ = ["linear_curve", "knn_fit", "knn_curve", "knn_at", "tune_knn_bootstrap", "loess_fit"]


def linear_curve(points: DataFrame, x: str = "x", y: str = "y", group_cols: Sequence[str] = ()) -> DataFrame:
    """Least-squares line per group: slope, intercept, n_points.

    When x takes fewer than two distinct values the slope is 0 and the intercept the
    mean y. The moments are merged map-side, one row per group.
    """
    g = list(group_cols)
    agg = (points.groupBy(*g) if g else points.groupBy()).agg(
        F.regr_slope(y, x).alias("_b"),
        F.regr_intercept(y, x).alias("_a"),
        F.avg(y).alias("_my"),
        F.count(F.lit(1)).alias("n_points"),
        F.min(x).alias("_lo"),
        F.max(x).alias("_hi"),
    )
    varies = F.col("_hi") > F.col("_lo")
    return agg.select(
        *g,
        F.when(varies, F.coalesce(F.col("_b"), F.lit(0.0))).otherwise(F.lit(0.0)).alias("slope"),
        F.when(varies, F.coalesce(F.col("_a"), F.col("_my"))).otherwise(F.col("_my")).alias("intercept"),
        F.col("n_points").cast("long"),
    )


def _positions(points: DataFrame, queries: DataFrame, g: list[str], weight: str | None):
    """Distinct point values with their rank, and each query's predecessor rank.

    pos of a distinct point value = number of distinct point values <= it; p of a query
    value = number of distinct point values <= it (0 when none).
    """
    w = F.col(weight) if weight else F.lit(1.0)
    agg = points.groupBy(*g, "x").agg(F.sum(w).alias("cnt"), F.sum(w * F.col("y")).alias("sy"))
    agg = agg.where(F.col("cnt") > 0)
    vals = agg.select(*g, F.col("x").alias("v"), F.lit(1).alias("isp")).unionByName(
        queries.select(*g, F.col("x0").alias("v"), F.lit(0).alias("isp"))
    )
    vals = vals.groupBy(*g, "v").agg(F.max("isp").alias("isp"))
    ranked = running_count(vals, g, "v", "isp", "cum")
    pts = agg.join(ranked.where(F.col("isp") == 1).select(*g, F.col("v").alias("x"), F.col("cum").alias("pos")), [*g, "x"])
    q = queries.join(ranked.select(*g, F.col("v").alias("x0"), F.col("cum").alias("p")), [*g, "x0"])
    return pts, q


def knn_fit(
    points: DataFrame,
    queries: DataFrame,
    ks: Sequence[int],
    group_cols: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """k-nearest-neighbour fit at each query value, for every k in `ks`.

    points: group..., x, y [, weight]; queries: group..., qid, x0 (one row per qid).
    The fit at x0 is the mean y of all points whose |x - x0| is at most the k-th smallest
    distance, every point tied at that distance included; all points when there are
    fewer than k. A point of weight w counts w times. Returns group..., qid, k, fitted.

    The k nearest points lie among the k distinct values on each side of x0, so each
    query is joined to at most 2*max(k) candidate ranks.
    """
    g = list(group_cols)
    kmax = max(ks)
    pts, q = _positions(points, queries, g, weight)
    offsets = F.explode(F.sequence(F.lit(1 - kmax), F.lit(kmax))).alias("_o")
    cand = q.select(*g, "qid", "x0", "p", offsets).select(*g, "qid", "x0", (F.col("p") + F.col("_o")).alias("pos"))
    cand = cand.join(pts, [*g, "pos"]).select(*g, "qid", "x0", "cnt", "sy", F.abs(F.col("x") - F.col("x0")).alias("d"))
    per_q = Window.partitionBy(*g, "qid")
    by_d = per_q.orderBy("d").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    cand = cand.withColumn("_cum", F.sum("cnt").over(by_d))
    outs = []
    for k in ks:
        dk = F.min(F.when(F.col("_cum") >= k, F.col("d"))).over(per_q)
        sel = cand.withColumn("_dk", dk).where(F.col("_dk").isNull() | (F.col("d") <= F.col("_dk")))
        outs.append(
            sel.groupBy(*g, "qid").agg((F.sum("sy") / F.sum("cnt")).alias("fitted")).withColumn("k", F.lit(k))
        )
    out = outs[0]
    for o in outs[1:]:
        out = out.unionByName(o)
    return out.select(*g, "qid", F.col("k").cast("int"), "fitted")


def knn_curve(points: DataFrame, k: int = 5) -> DataFrame:
    """kNN fit at every point's own x. points: id, x, y. Returns id, x, fitted."""
    # Each value is asked once, however many points share it.
    fit = written(knn_at(points, points.select(F.col("x").alias("x0")), k))
    return points.join(fit, F.col("x") == F.col("x0")).select("id", "x", "fitted")


def knn_at(points: DataFrame, values: DataFrame, k: int = 5) -> DataFrame:
    """kNN fit at distinct query values. points: x, y; values: x0. Returns x0, fitted."""
    q = values.select("x0").distinct().withColumn("qid", F.col("x0"))
    return knn_fit(points.select("x", "y"), q, [k]).select(F.col("qid").alias("x0"), "fitted")


def anchors(points: DataFrame, count: int = 100) -> list[float]:
    """At most count + 1 values of x, evenly spaced by rank from the least to the greatest.

    With m points in order of x these are the ones at floor(i * (m - 1) / count), each value once."""
    per_x = points.groupBy("x").agg(F.count(F.lit(1)).alias("c"))
    ranked = running_count(per_x, [], "x", "c", "upto")
    last = ranked.agg(F.max("upto")).first()[0]
    if not last:
        return []
    # The first i whose rank is not before this value's first point; its rank must be one of them.
    first, steps = F.col("upto") - F.col("c"), F.lit(last - 1)
    i = F.floor((first * count + steps - 1) / steps) if last > 1 else F.lit(0)
    chosen = ranked.where(F.floor(i * steps / count) < F.col("upto"))
    return [r["x"] for r in chosen.select("x").orderBy("x").collect()]


def line_through(x: Column, knots: list[tuple[float, float]]) -> Column:
    """The broken line through `knots` (x, y), sorted by x, found by halving; null outside."""
    if len(knots) == 1:
        return F.when(x == knots[0][0], F.lit(knots[0][1]))
    if len(knots) == 2:
        (x0, y0), (x1, y1) = knots
        inside = F.lit(y0) + (x - F.lit(x0)) * F.lit((y1 - y0) / (x1 - x0))
        return F.when(x == x1, F.lit(y1)).when((x >= x0) & (x < x1), inside)
    middle = len(knots) // 2
    return F.when(x < knots[middle][0], line_through(x, knots[: middle + 1])).otherwise(line_through(x, knots[middle:]))


def loess_anchor_curve(points: DataFrame, span: float = 0.5, count: int = 100) -> DataFrame:
    """id, x, fitted: the local line at a fixed number of anchors, and straight lines between them.

    points: id, x, y. The costly fit is made at the anchors only, however many points there are."""
    at = anchors(points, count)
    if not at:
        return points.select("id", "x", F.lit(None).cast("double").alias("fitted"))
    queries = points.sparkSession.createDataFrame([(x, x) for x in at], "qid double, x0 double")
    fit = {r["qid"]: r["fitted"] for r in loess_fit(points.select("x", "y"), queries, span).collect()}
    return points.select("id", "x", line_through(F.col("x"), [(x, fit[x]) for x in at]).alias("fitted"))


def _poisson_cdf() -> list[float]:
    """P(N <= j) of a Poisson(1) number for j = 0, 1, ... while it is below 1 in double precision.

    Bootstrap weights are drawn by inverting it at a hash-derived uniform number."""
    out, total, term, j = [], math.exp(-1.0), math.exp(-1.0), 0
    while total < 1.0 and (not out or total > out[-1]):
        out.append(total)
        j += 1
        term /= j
        total += term
    return out


def bootstrap_weight(seed: int, replicate: str, key: str):
    """Poisson(1) weight of `key` in a replicate, from a seeded 64-bit hash.

    A Poisson(1) count per point is the streaming form of drawing m points with
    replacement; weight 0 means the point is out of the bag.
    """
    u = F.xxhash64(F.lit(seed), F.col(replicate), F.col(key)).bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(
        float(1 << 53)
    )
    w = F.lit(0)
    for c in _poisson_cdf():
        w = w + F.when(u >= F.lit(c), F.lit(1)).otherwise(F.lit(0))
    return w


def tune_knn_bootstrap(
    points: DataFrame, ks: Sequence[int] = (5, 7, 9), replicates: int = 25, seed: int = 2023
) -> tuple[int, DataFrame]:
    """Pick k by mean out-of-bag rmse over bootstrap replicates (smallest k on a tie).

    points: id, x, y. All replicates are fitted in one job with the replicate as a group
    column, and one candidate set serves every k. Points left out of a replicate are summed by x, so
    each value is asked once, however many points share it. Returns (k, per-k error table).
    """
    reps = points.select("id", "x", "y", F.explode(F.sequence(F.lit(1), F.lit(replicates))).alias("b"))
    reps = reps.withColumn("w", bootstrap_weight(seed, "b", "id"))
    bag = reps.where(F.col("w") > 0).select("b", "x", "y", "w")
    y = F.col("y")
    oob = reps.where(F.col("w") == 0).groupBy("b", F.col("x").alias("qid")).agg(
        F.count(y).alias("c"), F.sum(y).alias("e1"), F.sum(y * y).alias("e2")
    )
    oob = written(oob)
    fit = knn_fit(bag, oob.select("b", "qid", F.col("qid").alias("x0")), list(ks), ["b"], weight="w")
    f = F.col("fitted")
    sse = F.greatest(F.col("e2") - 2 * f * F.col("e1") + F.col("c") * f * f, F.lit(0.0))
    per_rep = fit.join(oob, ["b", "qid"]).groupBy("b", "k").agg(F.sqrt(F.sum(sse) / F.sum("c")).alias("rmse"))
    per_k = per_rep.groupBy("k").agg(F.avg("rmse").alias("rmse"), F.count(F.lit(1)).alias("replicates"))
    rows = per_k.collect()
    if not rows:
        return int(min(ks)), per_k
    best = min(rows, key=lambda r: (r["rmse"], r["k"]))
    return int(best["k"]), per_k
