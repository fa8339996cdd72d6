"""Local straight-line fit with tricube weights, without pairing every query with every point.

For a query x0 over m points and q = max(2, floor(span * m)) neighbours, the q nearest
points are the positions [a, a + q - 1] of the sorted points that minimise
max(x0 - x[a], x[a + q - 1] - x0); that minimum is the bandwidth h. It is found by a
coarse pass over every B-th window start and a fine pass inside one block of starts
(B about sqrt(m)), so each query looks up O(sqrt(m)) positions by equi-join.

The weighted sums over the window use, for every d = x - x0 on one side of x0,
w = (1 - |d/h|^3)^3 expanded into powers of d up to d^9. Whole blocks of consecutive
positions contribute through their centred power sums sum (x - c)^i and
sum (x - c)^i * y (i <= 11), shifted to x0 by the binomial theorem; only the two
partly covered blocks on each side are summed point by point. Block centres lie within
h of x0 and blocks are narrower than the window, so the shifted sums stay well scaled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biaslab.operators.ranking import running_count

DEG = 11
# Tricube weight (1 - u^3)^3 = 1 - 3u^3 + 3u^6 - u^9 as coefficients of d^(3t), right of x0;
# left of x0, |d| = -d flips the sign of the odd powers.
RIGHT = [1.0, -3.0, 3.0, -1.0]
LEFT = [1.0, 3.0, 3.0, 1.0]


def loess_fit(points: DataFrame, queries: DataFrame, span: float = 0.5, group_cols: Sequence[str] = ()) -> DataFrame:
    """Local tricube line at each query. points: group..., x, y; queries: group..., qid, x0.

    With m points per group, q = max(2, floor(span*m)); h is the q-th smallest |x - x0| (the
    largest if m < q); weights (1 - (d/h)^3)^3 for d < h. Returns group..., qid, fitted: the
    weighted least-squares line at x0, the weighted mean when the weighted x do not vary,
    the mean y at x0 when h = 0, and the mean y of the q nearest when every weight is 0.
    """
    g = list(group_cols)
    if not g:
        # one series: give it a constant group key so every join below is on keys
        points = points.withColumn("_series", F.lit(0))
        queries = queries.withColumn("_series", F.lit(0))
        return loess_fit(points, queries, span, ["_series"]).drop("_series")
    pts = points.select(*g, "x", "y").withColumn("_one", F.lit(1))
    px = running_count(pts, g, ["x", "y"], "_one", "pos").select(*g, "pos", "x", "y")
    sizes = px.groupBy(*g).agg(F.count(F.lit(1)).alias("m"))
    sizes = sizes.withColumn("q", F.least(F.greatest(F.lit(2), F.floor(F.lit(span) * F.col("m"))), F.col("m")))
    sizes = sizes.withColumn("bs", F.greatest(F.lit(1), F.ceil(F.sqrt(F.col("m").cast("double")))).cast("long"))

    # p: number of points with x <= x0
    per_x = px.groupBy(*g, "x").agg(F.count(F.lit(1)).alias("c"), F.sum("y").alias("sy"))
    vals = per_x.select(*g, F.col("x").alias("v"), "c").unionByName(
        queries.select(*g, F.col("x0").alias("v"), F.lit(0).cast("long").alias("c"))
    ).groupBy(*g, "v").agg(F.sum("c").alias("c"))
    cum = running_count(vals, g, "v", "c", "p")
    q0 = queries.join(cum.select(*g, F.col("v").alias("x0"), "p"), [*g, "x0"]).join(sizes, g)
    q0 = q0.withColumn("a_lo", F.greatest(F.lit(1), F.col("p") - F.col("q") + 1)).withColumn(
        "a_hi", F.least(F.col("p") + 1, F.col("m") - F.col("q") + 1)
    )
    q0 = q0.withColumn("a_hi", F.greatest(F.col("a_hi"), F.col("a_lo")))
    q0 = q0.withColumn("sb", F.greatest(F.lit(1), F.ceil(F.sqrt((F.col("a_hi") - F.col("a_lo") + 1).cast("double")))).cast("long"))
    q0 = q0.checkpoint(eager=True)

    xa = px.select(*g, F.col("pos").alias("a"), F.col("x").alias("xa"))
    xb = px.select(*g, F.col("pos").alias("b"), F.col("x").alias("xb"))

    def window_cost(df: DataFrame) -> DataFrame:
        d = df.withColumn("b", F.col("a") + F.col("q") - 1).join(xa, [*g, "a"]).join(xb, [*g, "b"])
        return d.withColumn("left", F.col("x0") - F.col("xa")).withColumn("right", F.col("xb") - F.col("x0"))

    # coarse pass: every sb-th window start; the first whose right reach is at least its left
    coarse = q0.select(*g, "qid", "x0", "q", "a_lo", "a_hi", "sb", F.explode(
        F.sequence(F.col("a_lo"), F.col("a_hi"), F.col("sb"))).alias("a"))
    coarse = window_cost(coarse)
    first = coarse.groupBy(*g, "qid").agg(
        F.min(F.when(F.col("right") >= F.col("left"), F.col("a"))).alias("a1"), F.max("a").alias("a_last")
    )
    fine = q0.join(first, [*g, "qid"]).withColumn("a1", F.coalesce(F.col("a1"), F.col("a_hi")))
    fine = fine.select(*g, "qid", "x0", "q", F.explode(
        F.sequence(F.greatest(F.col("a_lo"), F.col("a1") - F.col("sb")), F.col("a1"))).alias("a"))
    fine = window_cost(fine).withColumn("f", F.greatest("left", "right"))
    # The least reach is at a* (the first start whose right reach covers its left) or
    # a* - 1; either of those windows holds every point closer than h, which a tied
    # window further away need not.
    star = fine.groupBy(*g, "qid").agg(
        F.min(F.when(F.col("right") >= F.col("left"), F.col("a"))).alias("a_star"), F.max("a").alias("a_max")
    )
    a_star = F.coalesce(F.col("a_star"), F.col("a_max") + 1)
    fine = fine.join(star, [*g, "qid"]).where((F.col("a") == a_star) | (F.col("a") == a_star - 1))
    best = fine.groupBy(*g, "qid").agg(F.min(F.struct("f", "a")).alias("w")).select(
        *g, "qid", F.col("w.f").alias("h"), F.col("w.a").alias("a")
    )
    qh = q0.join(best, [*g, "qid"]).select(*g, "qid", "x0", "p", "q", "bs", "h", "a")
    qh = qh.withColumn("lo", F.col("a")).withColumn("hi", F.col("a") + F.col("q") - 1).checkpoint(eager=True)

    # block power sums around each block's first x
    blk = px.join(sizes.select(*g, "bs"), g).withColumn("blk", ((F.col("pos") - 1) / F.col("bs")).cast("long"))
    centre = blk.groupBy(*g, "blk").agg(F.min("x").alias("c"), F.min("pos").alias("b_lo"), F.max("pos").alias("b_hi"))
    z = F.col("x") - F.col("c")
    moments = blk.join(centre, [*g, "blk"]).groupBy(*g, "blk", "c", "b_lo", "b_hi").agg(
        *[F.sum(F.pow(z, i) if i else F.lit(1.0)).alias(f"M{i}") for i in range(DEG + 1)],
        *[F.sum((F.pow(z, i) if i else F.lit(1.0)) * F.col("y")).alias(f"N{i}") for i in range(DEG + 1)],
    ).checkpoint(eager=True)

    sides = []
    for side, coef, lo_expr, hi_expr in (
        ("L", LEFT, F.col("lo"), F.least(F.col("p"), F.col("hi"))),
        ("R", RIGHT, F.greatest(F.col("p") + 1, F.col("lo")), F.col("hi")),
    ):
        part = qh.select(*g, "qid", "x0", "h", "bs", lo_expr.alias("s_lo"), hi_expr.alias("s_hi")).where(
            F.col("s_lo") <= F.col("s_hi")
        )
        part = part.withColumn("b1", ((F.col("s_lo") - 1) / F.col("bs")).cast("long")).withColumn(
            "b2", ((F.col("s_hi") - 1) / F.col("bs")).cast("long")
        )
        # whole blocks strictly inside [s_lo, s_hi]
        whole = part.select(*g, "qid", "x0", "h", "s_lo", "s_hi", F.explode(
            F.sequence(F.col("b1"), F.col("b2"))).alias("blk")).join(moments, [*g, "blk"])
        whole = whole.where((F.col("b_lo") >= F.col("s_lo")) & (F.col("b_hi") <= F.col("s_hi")))
        delta = F.col("c") - F.col("x0")
        s_cols = _shifted_sums(delta, "M", coef) + _shifted_sums(delta, "N", coef)
        whole = whole.select(*g, "qid", *s_cols)
        # positions of partly covered blocks, one by one
        edge_blocks = part.select(*g, "qid", "x0", "h", "s_lo", "s_hi", "bs", F.array_distinct(
            F.array("b1", "b2")).alias("bb")).select(*g, "qid", "x0", "h", "s_lo", "s_hi", "bs", F.explode("bb").alias("blk"))
        edge_blocks = edge_blocks.join(moments.select(*g, "blk", "b_lo", "b_hi"), [*g, "blk"]).where(
            (F.col("b_lo") < F.col("s_lo")) | (F.col("b_hi") > F.col("s_hi"))
        )
        edge = edge_blocks.select(*g, "qid", "x0", "h", F.explode(F.sequence(
            F.greatest(F.col("b_lo"), F.col("s_lo")), F.least(F.col("b_hi"), F.col("s_hi")))).alias("pos"))
        edge = edge.join(px, [*g, "pos"])
        d = F.col("x") - F.col("x0")
        e_cols = _point_sums(d, F.col("y"), coef)
        edge = edge.select(*g, "qid", *e_cols)
        sides.append(whole.unionByName(edge))
    allp = sides[0].unionByName(sides[1])
    names = [f"S{e}" for e in range(3)] + [f"T{e}" for e in range(2)] + ["U0"]
    sums = allp.groupBy(*g, "qid").agg(*[F.sum(f"_{n}").alias(n) for n in names])
    out = qh.join(sums, [*g, "qid"], "left").join(
        per_x.select(*g, F.col("x").alias("x0"), F.col("c").alias("c_at"), F.col("sy").alias("sy_at")), [*g, "x0"], "left"
    )
    h = F.col("h")
    s0 = F.col("S0")
    s1 = F.col("S1") / h
    s2 = F.col("S2") / (h * h)
    t0 = F.col("T0")
    t1 = F.col("T1") / h
    det = s0 * s2 - s1 * s1
    line = F.try_divide(s2 * t0 - s1 * t1, det)
    mean = F.try_divide(t0, s0)
    varies = det > F.lit(1e-9) * s0 * s2
    fitted = (
        F.when(h == 0, F.col("sy_at") / F.col("c_at"))
        .when(s0 <= F.lit(1e-12) * F.col("q"), F.col("U0") / F.col("q"))
        .when(varies, line)
        .otherwise(mean)
    )
    return out.select(*g, "qid", fitted.alias("fitted"))


def _weighted_power(coef, e: int):
    """(t, power) pairs of w * d^e = sum_t coef[t] * (d/h)^(3t) * d^e."""
    return [(t, e + 3 * t) for t in range(4)]


def _shifted_sums(delta, prefix: str, coef) -> list:
    """Per whole block: weighted sums over its points, from its centred power sums.

    d = z + delta with z = x - c; sum d^k = sum_i C(k, i) delta^(k-i) sum z^i. Returns
    columns _S0.._S2 (from M) or _T0.._T1 and _U0 (from N), scaled by h^-(3t) and, for
    the powers of d, by h^-e so that every term is of order one.
    """
    h = F.col("h")
    out = []
    es = range(3) if prefix == "M" else range(2)
    for e in es:
        total = None
        for t, k in _weighted_power(coef, e):
            # sum d^k / h^k
            sk = None
            for i in range(k + 1):
                term = (
                    F.lit(float(math.comb(k, i))) * F.pow(F.try_divide(delta, h), k - i)
                    * F.try_divide(F.col(f"{prefix}{i}"), F.pow(h, i))
                )
                sk = term if sk is None else sk + term
            part = F.lit(coef[t]) * sk
            total = part if total is None else total + part
        name = ("_S" if prefix == "M" else "_T") + str(e)
        out.append((F.when(h > 0, total).otherwise(F.lit(0.0)) * F.pow(h, e) if e else
                    F.when(h > 0, total).otherwise(F.lit(0.0))).alias(name))
    if prefix == "N":
        out.append(F.col("N0").alias("_U0"))
    return out


def _point_sums(d, y, coef) -> list:
    h = F.col("h")
    u = F.when(h > 0, F.try_divide(d, h)).otherwise(F.lit(0.0))
    w = None
    for t in range(4):
        part = F.lit(coef[t]) * F.pow(u, 3 * t)
        w = part if w is None else w + part
    return [
        w.alias("_S0"), (w * d).alias("_S1"), (w * d * d).alias("_S2"),
        (w * y).alias("_T0"), (w * d * y).alias("_T1"), y.alias("_U0"),
    ]
