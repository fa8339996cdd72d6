"""Hand-worked cases and brute-force checks of the operators on small invented rows."""

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from biaslab.functions import columns as C
from biaslab.operators import curves as CV
from biaslab.operators import effects as E
from biaslab.operators import quality
from biaslab.operators.backfit import backfit, kept_by
from biaslab.operators.profile import stat_band
from biaslab.operators.quota import mark_lowest
from biaslab.operators.recommend import top_unrated
from biaslab.operators.relational import top_k_with_ties
from biaslab.operators.splits import per_user_split

TRAIN = [(1, 1, 5.0), (1, 2, 3.0), (2, 1, 4.0), (2, 3, 2.0), (3, 1, 3.0), (3, 2, 1.0)]
TEST = [(1, 3, 3.5), (2, 2, 2.0), (3, 3, 1.0)]
SCHEMA = "user_id long, movie_id long, rating double"


def _map(df, key, val):
    return {r[key]: r[val] for r in df.collect()}


def test_effects_small_case(spark):
    train = spark.createDataFrame(TRAIN, SCHEMA)
    test = spark.createDataFrame(TEST, SCHEMA)
    mu = E.mean_rating(train)
    assert mu == pytest.approx(3.0)
    bm = E.movie_effect(train, mu, 0.0)
    assert _map(bm, "movie_id", "b_movie") == pytest.approx({1: 1.0, 2: -1.0, 3: -1.0})
    bu = E.user_effect(train, mu, bm, 0.0)
    assert _map(bu, "user_id", "b_user") == pytest.approx({1: 1.0, 2: 0.0, 3: -1.0})
    bm1 = E.movie_effect(train, mu, 1.0)
    assert _map(bm1, "movie_id", "b_movie") == pytest.approx({1: 0.75, 2: -0.666667, 3: -0.5}, abs=1e-6)
    bu1 = E.user_effect(train, mu, bm1, 1.0)
    assert _map(bu1, "user_id", "b_user") == pytest.approx({1: 0.638889, 2: -0.083333, 3: -0.694444}, abs=1e-6)
    r0 = E.rmse(test, "rating", F.lit(mu)).first()["rmse"]
    r1 = E.rmse(E.predict_biases(test, mu, bm, bu.withColumn("b_user", F.lit(0.0))), "rating", "pred").first()["rmse"]
    r2 = E.rmse(E.predict_biases(test, mu, bm, bu), "rating", "pred").first()["rmse"]
    assert (r0, r1, r2) == pytest.approx((1.322876, 1.040833, 0.288675), abs=1e-6)


def test_sweep_matches_direct_and_lambda_zero(spark):
    train = spark.createDataFrame(TRAIN, SCHEMA)
    test = spark.createDataFrame(TEST, SCHEMA)
    sweep = {r["lambda"]: r for r in E.tune_movie_lambda(train, test, 3.0).collect()}
    assert len(sweep) == 101 and sum(r["best"] for r in sweep.values()) == 1
    for lam in [0.0, 1.0, 2.3]:
        bm = E.movie_effect(train, 3.0, lam)
        direct = E.rmse(E.predict_biases(test, 3.0, bm, test.select("user_id").distinct().withColumn(
            "b_user", F.lit(0.0))), "rating", "pred").first()["rmse"]
        assert sweep[lam]["rmse"] == pytest.approx(direct, abs=1e-9)


POINTS = [(1, 1.0, 10.0), (2, 2.0, 20.0), (3, 4.0, 40.0), (4, 4.0, 60.0), (5, 7.0, 70.0)]


def test_line_and_knn_cases(spark):
    pts = spark.createDataFrame(POINTS, "id long, x double, y double")
    line = CV.linear_curve(pts).first()
    assert (line["slope"], line["intercept"]) == pytest.approx((10.377358, 2.641509), abs=1e-6)
    q = spark.createDataFrame([(0, 0.0), (1, 3.0), (2, 7.0)], "qid long, x0 double")
    fit = _map(CV.knn_fit(pts.select("x", "y"), q, [2]), "qid", "fitted")
    assert fit == pytest.approx({0: 15.0, 1: 40.0, 2: 56.666667}, abs=1e-6)


def test_line_without_spread(spark):
    pts = spark.createDataFrame([(1, 2.0, 1.0), (2, 2.0, 3.0)], "id long, x double, y double")
    line = CV.linear_curve(pts).first()
    assert (line["slope"], line["intercept"]) == (0.0, 2.0)


def _knn_brute(xs, ys, x0, k):
    d = np.abs(xs - x0)
    if len(xs) <= k:
        return ys.mean()
    dk = np.sort(d)[k - 1]
    return ys[d <= dk].mean()


def _loess_brute(xs, ys, x0, span=0.5):
    m = len(xs)
    q = max(2, int(math.floor(span * m)))
    d = np.abs(xs - x0)
    h = np.sort(d)[min(q, m) - 1]
    if h == 0:
        return ys[d == 0].mean()
    w = np.where(d < h, (1 - (d / h) ** 3) ** 3, 0.0)
    if w.sum() <= 0:
        return ys[d <= h].mean()
    dx = xs - x0
    s0, s1, s2 = w.sum(), (w * dx).sum(), (w * dx * dx).sum()
    t0, t1 = (w * ys).sum(), (w * dx * ys).sum()
    det = s0 * s2 - s1 * s1
    if det <= 1e-12 * s0 * s2:
        return t0 / s0
    return (s2 * t0 - s1 * t1) / det


def test_knn_and_loess_against_brute_force(spark):
    rng = random.Random(7)
    # many repeated x values, so ties at the k-th distance are common
    pts = [(i, float(rng.randint(0, 30)) / 2, rng.uniform(-1, 1)) for i in range(120)]
    xs = np.array([p[1] for p in pts])
    ys = np.array([p[2] for p in pts])
    df = spark.createDataFrame(pts, "id long, x double, y double")
    queries = [(j, float(j) / 3 - 1) for j in range(60)]
    q = spark.createDataFrame(queries, "qid long, x0 double")
    for k in (1, 5, 9):
        got = _map(CV.knn_fit(df.select("x", "y"), q, [k]), "qid", "fitted")
        for j, x0 in queries:
            assert got[j] == pytest.approx(_knn_brute(xs, ys, x0, k), abs=1e-9)
    got = _map(CV.loess_fit(df.select("x", "y"), q), "qid", "fitted")
    for j, x0 in queries:
        assert got[j] == pytest.approx(_loess_brute(xs, ys, x0), abs=1e-7)


def test_bootstrap_picks_a_candidate_k(spark):
    rng = random.Random(3)
    pts = spark.createDataFrame([(i, float(i), math.sin(i / 5) + rng.gauss(0, 0.1)) for i in range(80)],
                                "id long, x double, y double")
    k, table = CV.tune_knn_bootstrap(pts)
    assert k in (5, 7, 9)
    assert {r["k"] for r in table.collect()} == {5, 7, 9}


def test_week_rounding(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 3, 11, 59, 59),), (dt.datetime(2024, 1, 3, 12, 0, 0),)], "ts timestamp"
    )
    got = [r[0] for r in df.select(C.round_to_week("ts")).collect()]
    assert got == [dt.datetime(2023, 12, 31), dt.datetime(2024, 1, 7)]


def test_title_parsing(spark):
    rows = [("A (1990) (1995)",), ("A",), ("Tide(1950)",), ("B (1994) ",), ("C (19950)",), ('"Great" Tale: Two (2001)',)]
    df = spark.createDataFrame(rows, "title string").select(
        "title", C.title_name("title").alias("name"), C.title_year("title").alias("year"),
        C.display_title(F.lit("A, The B, The")).alias("disp"),
    )
    got = {r["title"]: (r["name"], r["year"]) for r in df.collect()}
    assert got["A (1990) (1995)"] == ("A (1990)", 1995)
    assert got["A"] == ("A", None)
    assert got["Tide(1950)"] == ("Tide(1950)", None)
    assert got["B (1994) "] == ("B (1994) ", None)
    assert got["C (19950)"] == ("C (19950)", None)
    assert got['"Great" Tale: Two (2001)'] == ('"Great" Tale: Two', 2001)
    assert df.first()["disp"] == "A B, The"


def test_per_user_split_counts(spark):
    # users with 1, 5 and 6 dev rows get 1, 1 and 2 test candidates
    rows = [(1, 100, 4.0)] + [(2, 100 + i, 3.0) for i in range(5)] + [(3, 100 + i, 2.0) for i in range(6)]
    dev = spark.createDataFrame(rows, SCHEMA).select(
        "*", F.lit(None).cast("timestamp").alias("ts"), F.lit("n").alias("name"),
        F.lit(2000).alias("year"), F.lit("g").alias("genres"))
    d = dev.withColumn("_h", C.seeded_md5("2023", "user_id", "movie_id"))
    marked = mark_lowest(d, ["user_id"], "_h", lambda n: C.ceil_div(n, 5), "t")
    counts = {r["user_id"]: r["c"] for r in marked.where("t").groupBy("user_id").agg(F.count("*").alias("c")).collect()}
    assert counts == {1: 1, 2: 1, 3: 2}
    assert per_user_split(dev).count() == len(rows)


def test_mark_lowest_equals_window_rank_on_a_hot_group(spark):
    rng = random.Random(11)
    rows = [(0 if rng.random() < 0.6 else rng.randint(1, 30), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g long, i long").withColumn("h", F.md5(F.col("i").cast("string")))
    got = mark_lowest(df, ["g"], "h", lambda n: C.ceil_div(n, 5), "sel", prefix_chars=2)
    from pyspark.sql import Window
    w = Window.partitionBy("g").orderBy("h")
    want = df.withColumn("sel", F.row_number().over(w) <= C.ceil_div(F.count("*").over(Window.partitionBy("g")), 5))
    a = {(r["g"], r["i"]): r["sel"] for r in got.collect()}
    b = {(r["g"], r["i"]): r["sel"] for r in want.collect()}
    assert a == b


def test_top_k_with_ties(spark):
    df = spark.createDataFrame([(1, 9), (2, 7), (3, 7), (4, 3)], "id long, n long")
    got = {r["id"]: r["rank"] for r in top_k_with_ties(df, "n", 2).collect()}
    assert got == {1: 1, 2: 2, 3: 2}


def test_standard_error_of_one_row_group(spark):
    df = spark.createDataFrame([("a", 4.0), ("b", 3.0), ("b", 5.0)], "genres string, rating double")
    got = {r["genres"]: r["se"] for r in stat_band(df, "genres", 1).collect()}
    assert got["a"] is None and got["b"] == pytest.approx(1.0)


def test_backfit_deals_out_heavy_movies(spark):
    data = [(u, m, float((u * m) % 10 + 1) / 2) for u in range(1, 31) for m in range(1, 6) if m == 1 or (u + m) % 3]
    df = spark.createDataFrame(data, SCHEMA)
    whole, dealt = (backfit(df, 2.5, part_rows=rows) for rows in (1000, 4))
    for one, other, key, value in zip(whole, dealt, ("movie_id", "user_id"), ("b_movie", "b_user")):
        assert _map(one, key, value) == pytest.approx(_map(other, key, value), abs=1e-7)


def test_backfit_steps_leave_the_ratings_in_place(spark):
    rows = spark.createDataFrame(TRAIN, SCHEMA)
    kept = kept_by(rows.select("user_id", "movie_id"), "user_id")
    met = kept.join(rows.select("user_id", "rating").hint("merge"), "user_id")
    plan = met._jdf.queryExecution().executedPlan().toString()
    kept.unpersist()
    assert plan.count("ENSURE_REQUIREMENTS") == 1  # the other side only


def test_backfit_reaches_the_penalised_minimum(spark):
    rng = random.Random(5)
    rows = list({(rng.randint(1, 15), rng.randint(1, 12)): None for _ in range(90)})
    data = [(u, m, float(rng.randint(1, 10)) / 2) for u, m in rows]
    df = spark.createDataFrame(data, SCHEMA)
    mu = sum(r[2] for r in data) / len(data)
    bm, bu, _ = backfit(df, mu, 2.3, 4.8, tol=1e-12)
    users = sorted({r[0] for r in data})
    movies = sorted({r[1] for r in data})
    n = len(movies) + len(users)
    a = np.zeros((n, n))
    b = np.zeros(n)
    for u, m, r in data:
        i, j = movies.index(m), len(movies) + users.index(u)
        for p in (i, j):
            b[p] += r - mu
            a[p, i] += 1
            a[p, j] += 1
    for i in range(len(movies)):
        a[i, i] += 2.3
    for j in range(len(users)):
        a[len(movies) + j, len(movies) + j] += 4.8
    sol = np.linalg.solve(a, b)
    got_m = _map(bm, "movie_id", "b_movie")
    got_u = _map(bu, "user_id", "b_user")
    for i, m in enumerate(movies):
        assert got_m[m] == pytest.approx(sol[i], abs=1e-6)
    for j, u in enumerate(users):
        assert got_u[u] == pytest.approx(sol[len(movies) + j], abs=1e-6)


def test_recommendations_against_brute_force(spark):
    rng = random.Random(9)
    movies = [(m, rng.choice([0.5, 0.1, -0.2, 0.3, 0.3])) for m in range(1, 40)]
    users = [(u, rng.uniform(-0.5, 0.5)) for u in range(1, 12)]
    rated = list({(u, rng.randint(1, 39)) for u in range(1, 12) for _ in range(rng.randint(0, 30))})
    mdf = spark.createDataFrame(movies, "movie_id long, b_movie double")
    udf = spark.createDataFrame(users, "user_id long, b_user double")
    rdf = spark.createDataFrame(rated, "user_id long, movie_id long")
    got = {(r["user_id"], r["rank"]): r["movie_id"] for r in top_unrated(rdf, mdf, udf, 3.5, 10).collect()}
    seen = {}
    for u, m in rated:
        seen.setdefault(u, set()).add(m)
    for u, _ in users:
        cand = sorted((m for m, _ in movies if m not in seen.get(u, set())),
                      key=lambda m: (-dict(movies)[m], m))[:10]
        assert [got.get((u, i + 1)) for i in range(len(cand))] == cand


def test_loess_groups_against_brute_force(spark):
    rng = random.Random(21)
    series = {"a": [(rng.uniform(0, 50), rng.gauss(0, 1)) for _ in range(400)],
              "b": [(rng.expovariate(0.2), rng.gauss(1, 2)) for _ in range(150)]}
    pts = spark.createDataFrame([(s, x, y) for s, v in series.items() for x, y in v], "s string, x double, y double")
    qs = [("a", j, j * 0.5) for j in range(100)] + [("b", j, j * 0.3) for j in range(60)]
    q = spark.createDataFrame(qs, "s string, qid long, x0 double")
    got = {(r["s"], r["qid"]): r["fitted"] for r in CV.loess_fit(pts, q, 0.5, ["s"]).collect()}
    for s, j, x0 in qs:
        xs = np.array([p[0] for p in series[s]])
        ys = np.array([p[1] for p in series[s]])
        assert got[(s, j)] == pytest.approx(_loess_brute(xs, ys, x0), rel=1e-6, abs=1e-7)


def test_anchored_curve_meets_the_local_line_at_its_anchors(spark):
    rng = np.random.default_rng(8)
    for m in (60, 300):
        x = np.round(rng.exponential(size=m), 2)
        pts = spark.createDataFrame([(i, float(a), float(np.sin(a))) for i, a in enumerate(x)], "id long, x double, y double")
        exact = {r["qid"]: r["fitted"] for r in CV.loess_fit(pts.select("x", "y"), pts.selectExpr("id as qid", "x as x0")).collect()}
        got = {r["id"]: r["fitted"] for r in CV.loess_anchor_curve(pts).collect()}
        at = np.unique(np.sort(x)[[i * (m - 1) // 100 for i in range(101)]])
        value = {a: exact[int(np.flatnonzero(x == a)[0])] for a in at}
        want = np.interp(x, at, [value[a] for a in at])
        assert np.allclose([got[i] for i in range(m)], want, atol=1e-9)
        if m <= 101:
            assert np.allclose(want, [exact[i] for i in range(m)], atol=1e-9)
    assert CV.loess_anchor_curve(pts.where("false")).count() == 0


def test_keys_are_compared_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(quality, "TASK_ROWS", 10)
    rows = spark.createDataFrame([(u, m, r) for u in range(5) for m in range(5) for r in (1.0, 2.0, 2.0)], SCHEMA)
    per_key = quality.rows_per_key(rows, rows.count())
    assert per_key.rdd.getNumPartitions() == 8
    assert [r["rows"] for r in per_key.collect()] == [2] * 25


def test_user_effects_of_several_models_in_one_pass(spark):
    train = spark.createDataFrame(TRAIN, SCHEMA)
    plain, shrunk = (E.movie_effect(train, 3.0, lam) for lam in (0.0, 1.0))
    movies = plain.select("movie_id", F.col("b_movie").alias("m0")).join(shrunk.select("movie_id", F.col("b_movie").alias("m1")), "movie_id")
    both = E.user_effects(train, 3.0, movies, {"u0": ("m0", 0.0), "u1": ("m1", 1.0)})
    assert _map(both, "user_id", "u0") == pytest.approx({1: 1.0, 2: 0.0, 3: -1.0})
    assert _map(both, "user_id", "u1") == pytest.approx({1: 0.638889, 2: -0.083333, 3: -0.694444}, abs=1e-6)
