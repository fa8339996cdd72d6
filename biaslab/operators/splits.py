"""Reproducible splits: the stratified holdout, its cold-start repair, the per-user split.

Rows are ordered by a seeded md5 of their key rather than by a random generator, so a
split is the same on every engine and under any partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from biaslab.functions import columns as C
from biaslab.operators.quota import mark_lowest
from biaslab.workspace import written

HOLDOUT_SEED = "1"
INNER_SEED = "2023"
STRATA_PROBS = [0.0, 0.25, 0.5, 0.75, 1.0]


def rating_cuts(df: DataFrame) -> list[float]:
    """Distinct 0/25/50/75/100 percentiles of rating, linear interpolation.

    The exact percentile keeps one counter per distinct rating value, so its state is
    bounded by the star scale, not by the row count.
    """
    row = df.agg(F.percentile("rating", STRATA_PROBS).alias("p")).first()
    values = row["p"] if row is not None else None
    if not values:
        return []
    return sorted({float(v) for v in values if v is not None})


def stratum(rating: str, cuts: list[float]):
    """Stratum index: intervals between consecutive cuts, right-closed, lowest end included."""
    if len(cuts) < 2:
        return F.lit(1)
    expr = None
    for i, c in enumerate(cuts[1:], start=1):
        cond = F.col(rating) <= F.lit(c)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.otherwise(F.lit(len(cuts) - 1))


def holdout_split(ratings: DataFrame, fraction_tenths: int = 1) -> DataFrame:
    """Label every row 'dev' or 'holdout' in `split`; `candidate` marks those drawn at first.

    In each rating stratum of m rows the ceil(m * tenths / 10) rows with the smallest
    md5('1:user:movie') are candidates. A candidate is held out only when both its user
    and its movie also occur among non-candidates; the rest return to dev (one pass).
    """
    cuts = rating_cuts(ratings)
    d = ratings.withColumn("_stratum", stratum("rating", cuts)).withColumn(
        "_h", C.seeded_md5(HOLDOUT_SEED, "user_id", "movie_id")
    )
    marked = mark_lowest(
        d, ["_stratum"], "_h", lambda n: C.ceil_div(n * F.lit(fraction_tenths), 10), "candidate", few_groups=True
    )
    return repair_cold_start(written(marked.drop("_stratum", "_h")), "candidate")


def repair_cold_start(marked: DataFrame, cand: str) -> DataFrame:
    """Candidates whose user or movie is absent among non-candidates stay in dev.

    Only candidate rows (a tenth) are joined against the distinct keys of the rest.
    """
    rest = marked.where(~F.col(cand))
    cands = marked.where(F.col(cand))
    users = rest.select("user_id").distinct().withColumn("_u", F.lit(True))
    movies = written(rest.select("movie_id").distinct().withColumn("_m", F.lit(True)))
    checked = cands.join(users, "user_id", "left").join(movies, "movie_id", "left")
    held = F.coalesce(F.col("_u") & F.col("_m"), F.lit(False))
    checked = checked.withColumn("split", F.when(held, "holdout").otherwise("dev")).drop("_u", "_m")
    return checked.unionByName(rest.withColumn("split", F.lit("dev"))).select(*marked.columns, "split")


def per_user_split(dev: DataFrame) -> DataFrame:
    """Label each dev row 'train', 'test' or 'dropped'.

    For a user with m rows the ceil(m/5) rows with the smallest md5('2023:user:movie')
    are test candidates. Only movies with both train and test candidates keep their rows;
    all others are dropped. Users are not aligned.

    A user has at most one row for each movie, so one task can rank all rows of a user. Hashes are
    made after the rows are dealt out, and only the movies to drop are joined to them.
    """
    d = dev.repartition("user_id").withColumn("_h", C.seeded_md5(INNER_SEED, "user_id", "movie_id"))
    user = Window.partitionBy("user_id")
    test = F.row_number().over(user.orderBy("_h")) <= C.ceil_div(F.count(F.lit(1)).over(user), 5)
    marked = written(d.withColumn("_test", test).drop("_h"))
    one_sided = marked.groupBy("movie_id").agg((F.min("_test") == F.max("_test")).alias("_drop")).where("_drop")
    side = F.when(F.col("_drop"), "dropped").when(F.col("_test"), "test").otherwise("train")
    return marked.join(written(one_sided), "movie_id", "left").select(*dev.columns, side.alias("side"))
