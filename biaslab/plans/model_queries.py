"""Queries of the curve, genre and full-model stages of the analysis.

The inner model is fitted on the train rows with k = 5 for both curves and scored on the
test rows; the final model is refitted on the dev rows, its neighbour counts chosen by
bootstrap, and scored on the holdout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biaslab.functions import columns as C
from biaslab.operators import curves as CV
from biaslab.operators import effects as E
from biaslab.operators import genres as G
from biaslab.operators import profile as PR
from biaslab.operators import significance
from biaslab.plans.analysis import analysis_for
from biaslab.workspace import Workspace, written

CURVE_METHODS = ["linear", "loess", "knn"]


def _inner(spark, data_dir):
    return analysis_for(spark, data_dir).inner_fit


def rate_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per train movie: n, year, rate and mean residual after mean, movie and user biases."""
    return _inner(spark, data_dir).rate_points


def linear_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of residual against rate over the rate points."""
    return CV.linear_curve(_inner(spark, data_dir).rate_xy())


def knn_curve(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """k-nearest-neighbour fit of residual against rate at every rate point."""
    fit = CV.knn_curve(_inner(spark, data_dir).rate_xy(), k)
    return fit.select(F.col("id").alias("movie_id"), F.col("x").alias("rate"), "fitted")


def loess_curve(spark: SparkSession, data_dir: str, span: float = 0.5) -> DataFrame:
    """Local tricube line (span 0.5) of residual against rate at every rate point."""
    xy = _inner(spark, data_dir).rate_xy()
    rates = xy.select(F.col("x").alias("qid"), F.col("x").alias("x0")).distinct()
    fit = written(CV.loess_fit(xy.select("x", "y"), rates, span))
    return xy.join(fit, F.col("x") == F.col("qid")).select(F.col("id").alias("movie_id"), F.col("x").alias("rate"), "fitted")


def loess_anchor_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """The local line of residual against rate at 101 anchors, and straight lines between them."""
    fit = CV.loess_anchor_curve(_inner(spark, data_dir).rate_xy())
    return fit.select(F.col("id").alias("movie_id"), F.col("x").alias("rate"), "fitted")


def tune_knn_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """k of the rate curve chosen from 5, 7, 9 by bootstrap error, refitted on all points."""
    xy = _inner(spark, data_dir).rate_xy()
    k, _ = CV.tune_knn_bootstrap(xy)
    fit = CV.knn_curve(xy, k)
    return fit.select(F.col("id").alias("movie_id"), F.col("x").alias("rate"), F.lit(k).cast("int").alias("k"), "fitted")


def _best_of(df: DataFrame, order: list[str]) -> DataFrame:
    """Mark the least rmse, ties to the first method of `order`."""
    pos = F.array_position(F.array(*[F.lit(m) for m in order]), F.col("method"))
    rows = df.withColumn("_pos", pos).collect()
    scored = [r for r in rows if r["rmse"] is not None]
    best = min(scored, key=lambda r: (r["rmse"], r["_pos"]))["method"] if scored else None
    return df.withColumn("best", F.col("method") == F.lit(best) if best else F.lit(False))


def _curve_values(points: DataFrame, values: DataFrame) -> DataFrame:
    """The three curves through points (x, y) at query values x0: x0, linear, loess, knn."""
    line = CV.linear_curve(points).first()
    q = values.select("x0").distinct().withColumn("qid", F.col("x0"))
    lo = CV.loess_fit(points.select("x", "y"), q).select(F.col("qid").alias("x0"), F.col("fitted").alias("loess"))
    kn = CV.knn_at(points.select("x", "y"), q.select("x0"), 5).withColumnRenamed("fitted", "knn")
    lin = F.lit(line["intercept"]) + F.lit(line["slope"]) * F.col("x0") if line else F.lit(None).cast("double")
    return q.select("x0").join(lo, "x0", "left").join(kn, "x0", "left").withColumn("linear", lin)


def _compare(scored: DataFrame, base: F.Column) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("n_scored")]
    for m in CURVE_METHODS:
        e = F.col("rating") - base - F.col(m)
        aggs.append(F.sqrt(F.avg(e * e)).alias(m))
    # Written, since finding the least and returning the rows would each fit all curves again.
    one = written(scored.agg(*aggs))
    stack = ", ".join(f"'{m}', {m}" for m in CURVE_METHODS)
    long = one.selectExpr("n_scored", f"stack(3, {stack}) as (method, rmse)").select(
        "method", "rmse", F.col("n_scored").cast("long")
    )
    return _best_of(long, CURVE_METHODS)


def compare_curve_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rmse of adding the rate effect by line, local fit or kNN, and the least."""
    m = _inner(spark, data_dir)
    xy = m.rate_xy()
    curves = _curve_values(xy, xy.select(F.col("x").alias("x0")))
    rates = xy.select(F.col("id").alias("movie_id"), F.col("x").alias("x0")).join(curves, "x0")
    scored = m.with_biases(m.score_rows).join(rates, "movie_id")
    return _compare(scored, F.lit(m.mu) + F.col("b_movie") + F.col("b_user"))


def compare_curves_after_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rmse of a rate curve or a date curve straight after the mean, by each curve method."""
    a = analysis_for(spark, data_dir)
    m, week = a.inner_fit, C.week_start_seconds("ts").cast("double")
    deviation = F.avg(F.col("rating") - F.lit(m.mu)).alias("y")
    rates = m.rate_points.where(F.col("rate").isNotNull()).select("movie_id", F.col("rate").alias("x0"))
    by_movie = a.train().groupBy("movie_id").agg(deviation).join(rates, "movie_id").select(F.col("x0").alias("x"), "y")
    predictors = {
        "rate": (by_movie, a.test().join(rates, "movie_id")),
        "date": (a.train().groupBy(week.alias("x")).agg(deviation), a.test().withColumn("x0", week)),
    }
    parts = []
    for name, (points, rows) in predictors.items():
        curves = written(_curve_values(written(points), rows.select("x0")))
        parts.append(_compare(rows.join(curves, "x0"), F.lit(m.mu)).select(F.lit(name).alias("predictor"), "method", "rmse", "n_scored", "best"))
    return parts[0].unionByName(parts[1])


def term_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gain of each term of the model on the test rows, with its standard error over users."""
    a = analysis_for(spark, data_dir)
    m = a.inner_fit.fit()
    rows = a.test().withColumn("week", C.round_to_week("ts"))
    effects = [(m.movies, "movie_id", "movie"), (m.users, "user_id", "user"), (m.rate, "movie_id", "rate"), (m.date, "week", "date"), (m.genres, "genres", "genres")]
    for table, key, term in effects:
        rows = rows.join(table.select(key, f"b_{term}"), key, "left")
    return significance.term_significance(rows, m.mu, [term for *_, term in effects])


def rate_effect(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Popularity effect after the mean only: kNN of each movie's mean deviation against rate."""
    a = analysis_for(spark, data_dir)
    m = a.inner_fit
    dev = a.train().groupBy("movie_id").agg(F.avg(F.col("rating") - F.lit(m.mu)).alias("residual"))
    pts = m.rate_points.where(F.col("rate").isNotNull()).select("movie_id", "rate").join(dev, "movie_id")
    fit = CV.knn_curve(pts.select(F.col("movie_id").alias("id"), F.col("rate").alias("x"), F.col("residual").alias("y")), k)
    eff = pts.join(fit.select(F.col("id").alias("movie_id"), F.col("fitted").alias("b_rate")), "movie_id")
    e = F.col("rating") - F.lit(m.mu) - F.col("b_rate")
    r = a.test().join(eff.select("movie_id", "b_rate"), "movie_id").agg(F.sqrt(F.avg(e * e)).alias("r")).first()["r"]
    return eff.select("movie_id", "rate", "residual", "b_rate", F.lit(r).cast("double").alias("rmse_test"))


def date_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rounded train week: n and mean residual after mean, movie, user and rate effects."""
    return _inner(spark, data_dir).date_points


def date_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """kNN curve of weekly residual against week at every week of train or test rows."""
    return _inner(spark, data_dir).date


def trend_curve(spark: SparkSession, data_dir: str, points_per_series: int = 100) -> DataFrame:
    """Local-line trend of mean rating against week and against rate on an even grid."""
    a = analysis_for(spark, data_dir)
    wk = PR.weekly_mean_rating(a.clean).select(
        F.lit("week").alias("series"), F.unix_seconds("week").cast("double").alias("x"), F.col("avg_rating").alias("y")
    )
    rt = PR.movie_rate(a.enriched()).where(F.col("rate").isNotNull()).select(
        F.lit("rate").alias("series"), F.col("rate").alias("x"), F.col("avg_rating").alias("y")
    )
    pts = wk.unionByName(rt)
    last = points_per_series - 1
    bounds = pts.groupBy("series").agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    grid = bounds.select("series", "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(last))).alias("i")).select(
        "series", F.col("i").cast("int").alias("i"),
        (F.col("lo") + F.col("i") * (F.col("hi") - F.col("lo")) / F.lit(float(last))).alias("x"),
    )
    q = grid.select("series", F.col("i").alias("qid"), F.col("x").alias("x0"))
    fit = CV.loess_fit(pts, q, 0.5, ["series"])
    return grid.join(fit.withColumnRenamed("qid", "i"), ["series", "i"]).select("series", "i", "x", "fitted")


def compare_date_curve_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rmse of adding the week effect by line, local fit or kNN after all earlier effects."""
    m = _inner(spark, data_dir)
    pts = m.date_xy().select("x", "y")
    left = F.col("rating") - F.lit(m.mu) - F.col("b_movie") - F.col("b_user") - F.col("b_rate")
    # Written, since each curve asks for the weeks again.
    rows = written(m.with_rate(m.score_rows).select(C.week_start_seconds("ts").cast("double").alias("x0"), left.alias("rating")))
    curves = written(_curve_values(pts, written(rows.select("x0").distinct())))
    return _compare(rows.join(curves, "x0"), F.lit(0.0))


def genre_combo_effect(
    spark: SparkSession, data_dir: str, after: str = "all", min_support: int = G.MIN_SUPPORT
) -> DataFrame:
    """Mean residual per whole genre string on train rows, for well-supported strings."""
    m = _inner(spark, data_dir)
    if after == "all" and min_support == G.MIN_SUPPORT:
        return m.genres
    rows = m.with_date(m.fit_rows)
    res = m.residual_all() if after == "all" else F.col("rating") - F.lit(m.mu)
    return G.genre_combo_effect(rows, res, min_support)


def genre_effect_duplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per single genre: mean deviation from mu, each genre of a rating carrying all of it."""
    a = analysis_for(spark, data_dir)
    return G.single_genre_effect(a.train(), F.col("rating") - F.lit(a.mu), shared=False)


def genre_effect_shared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per single genre: mean residual after all effects, shared equally among a rating's genres."""
    m = _inner(spark, data_dir)
    return G.single_genre_effect(m.with_date(m.fit_rows), m.residual_all(), shared=True)


def combine_genre_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rmse of mu plus the mean or the sum of single-genre effects of each test row."""
    a = analysis_for(spark, data_dir)
    single = G.single_genre_effect(a.train(), F.col("rating") - F.lit(a.mu), shared=False)
    return G.combine_genre_effects(a.test(), single, a.mu)


def scoring_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows whose genre string is supported by the final genre filter, and their share."""
    a = analysis_for(spark, data_dir)
    sup = a.inner_fit.genres.select("genres").withColumn("_ok", F.lit(True))
    j = a.test().join(sup, "genres", "left")
    return j.agg(F.count(F.lit(1)).alias("n_rows"), F.count("_ok").alias("n_kept")).select(
        F.col("n_rows").cast("long"), F.col("n_kept").cast("long"),
        F.coalesce(F.try_divide(F.col("n_kept").cast("double"), F.col("n_rows").cast("double")), F.lit(0.0)).alias("ratio"),
    )


def fit_additive_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model refitted on the dev rows, as (component, key, value) rows."""
    return analysis_for(spark, data_dir).final_fit().fit().long_table()


def _score(fit) -> DataFrame:
    n_holdout = fit.score_rows.count()
    p = fit.predict(fit.score_rows)
    e = F.col("rating") - F.col("pred")
    return p.agg(F.count(F.lit(1)).alias("n_scored"), F.sqrt(F.avg(e * e)).alias("rmse")).select(
        F.lit(n_holdout).cast("long").alias("n_holdout"),
        F.col("n_scored").cast("long"),
        (F.col("n_scored") / F.lit(float(n_holdout)) if n_holdout else F.lit(0.0)).alias("coverage"),
        "rmse",
    )


def score_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final rmse of the refitted model on the holdout, with its coverage."""
    return _score(analysis_for(spark, data_dir).final_fit().fit())


def full_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ten ledger rows: six baselines, rate, date, genre string, and the holdout score."""
    a = analysis_for(spark, data_dir)
    m = a.inner_fit
    base = E.baseline_leaderboard(a.train(), a.test(), a.mu)
    n_test = a.test().count()
    rows = m.with_date(m.score_rows).join(m.genres.select("genres", "b_genres"), "genres", "left")
    core = F.lit(m.mu) + F.col("b_movie") + F.col("b_user") + F.col("b_rate")
    preds = {"reg_movie_reg_user_rate": core, "plus_date": core + F.col("b_date"),
             "plus_genres": core + F.col("b_date") + F.col("b_genres")}
    aggs = []
    for name, p in preds.items():
        e = F.col("rating") - p
        aggs += [F.sqrt(F.avg(e * e)).alias(f"r_{name}"), F.count(e).alias(f"n_{name}")]
    one = rows.agg(*aggs)
    stack = ", ".join(f"'{n}', r_{n}, n_{n}" for n in preds)
    extra = one.selectExpr(f"stack(3, {stack}) as (method, rmse, n_scored)").select(
        "method", "rmse", F.col("n_scored").cast("long"), F.lit(n_test).cast("long").alias("n_test")
    )
    final = _score(a.final_fit().fit()).select(
        F.lit("final_holdout").alias("method"), "rmse", "n_scored", F.col("n_holdout").alias("n_test")
    )
    order = E.BASELINE_METHODS + list(preds) + ["final_holdout"]
    out = base.unionByName(extra).unionByName(final)
    pos = F.array_position(F.array(*[F.lit(x) for x in order]), F.col("method")).cast("int")
    return out.select(pos.alias("row"), "method", "rmse", "n_scored", "n_test")


def persist_model_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the splits and every fitted table, then read each back: name, rows, path.

    Saved models and the tables of other reports lie in the same folder; they are left out, and so
    are folders that hold no complete table."""
    a = analysis_for(spark, data_dir)
    fits = [a.final_fit().fit(), a.inner_fit.fit()]
    ws = a.ws
    own = ("clean_ratings", "holdout_split", "per_user_split", *(f"{fit.prefix}_" for fit in fits))
    out = []
    for name in ws.names():
        if name.startswith(own) and ws.exists(name):
            out.append((name, ws.read(name).count(), ws.path(name)))
    return spark.createDataFrame(out, "table string, rows bigint, path string")


def resume_model_fit(spark: SparkSession, data_dir: str, stop_after: str = "date_points") -> DataFrame:
    """Stop a final-model fit after a stage, restart it, and return the completed model.

    The restart reads every stage already written (the k of the rate curve among them)
    and computes only the missing ones.
    """
    from biaslab.operators.model import StopFit

    a = analysis_for(spark, data_dir)
    ws = Workspace.fresh(spark, "resume")
    try:
        a.final_fit(stop_after=stop_after, ws=ws).fit()
    except StopFit:
        pass
    return a.final_fit(ws=ws).fit().long_table()
