"""Reports on the fitted terms against pandas and numpy, from the same written train and test rows."""

import numpy as np
import pandas as pd
import pytest

from biaslab.operators import genres as G
from biaslab.operators.profile import AS_OF_YEAR
from biaslab.operators.significance import term_significance
from biaslab.plans import model_queries as MQ
from biaslab.plans.analysis import analysis_for


def rmse(error) -> float:
    return float(np.sqrt(np.mean(np.square(error))))


def local_line(x, y, at):
    far = np.abs(x - at)
    h = np.sort(far)[max(2, len(x) // 2) - 1]
    w = np.where(far < h, (1 - (far / h) ** 3) ** 3, 0)
    if w.sum() == 0:
        return y[far <= h].mean()
    mx, my = np.average(x, weights=w), np.average(y, weights=w)
    return my + (at - mx) * np.sum(w * (x - mx) * (y - my)) / np.sum(w * (x - mx) ** 2)


def near_mean(x, y, at, k=5):
    far = np.abs(x - at)
    return y[far <= np.sort(far)[k - 1]].mean()


@pytest.fixture(scope="module")
def parts(spark, sf001):
    a = analysis_for(spark, sf001)
    week = "(unix_seconds(ts) - 259200 + 302400) div 604800 * 604800 + 259200.0D as week"
    return a, *(df.selectExpr("user_id", "movie_id", "rating", "genres", "year", week).toPandas() for df in (a.train(), a.test()))


def test_curves_after_the_mean(spark, sf001, parts):
    _, train, test = parts
    left = train.rating - train.rating.mean()
    years = AS_OF_YEAR - train.groupby("movie_id").year.first()
    rate = (train.groupby("movie_id").size() / years)[years > 0].dropna()
    got = {(r["predictor"], r["method"]): r for r in MQ.compare_curves_after_mean(spark, sf001).collect()}
    effect = {r["movie_id"]: r for r in MQ.rate_effect(spark, sf001).collect()}
    assert {m: r["rate"] for m, r in effect.items()} == pytest.approx(rate.to_dict())
    for name, x, y, at in (
        ("rate", rate, left.groupby(train.movie_id).mean()[rate.index], test.movie_id.map(rate)),
        ("date", (w := left.groupby(train.week).mean()).index.to_series(), w, test.week),
    ):
        x, y = x.to_numpy(float), y.to_numpy(float)
        slope, intercept = np.polyfit(x - x.mean(), y, 1)
        curves = {"linear": lambda v: intercept + slope * (v - x.mean()), "loess": lambda v: local_line(x, y, v), "knn": lambda v: near_mean(x, y, v)}
        errors = {}
        for method, curve in curves.items():
            value = at.map({v: curve(v) for v in at.dropna().unique()})
            errors[method] = rmse((test.rating - train.rating.mean() - value).dropna())
            assert got[name, method]["rmse"] == pytest.approx(errors[method], abs=1e-7) and got[name, method]["n_scored"] == at.notna().sum()
        assert [m for m in curves if got[name, m]["best"]] == [min(errors, key=errors.get)]
    assert effect[int(rate.index[0])]["rmse_test"] == pytest.approx(got["rate", "knn"]["rmse"])


def test_single_genre_effects(spark, sf001, parts):
    a, train, test = parts
    each = train.dropna(subset="genres").assign(d=train.rating - train.rating.mean())
    each = each.assign(genre=each.genres.str.split("|"), parts=each.genres.str.count(r"\|") + 1).explode("genre")
    want = each.groupby("genre").d.mean().to_dict()
    assert {r["genre"]: r["b_genre"] for r in MQ.genre_effect_duplicated(spark, sf001).collect()} == pytest.approx(want)
    shared = G.single_genre_effect(a.train(), a.train().rating - float(train.rating.mean()), shared=True)
    assert {r["genre"]: r["b_genre"] for r in shared.collect()} == pytest.approx((each.d / each.parts).groupby(each.genre).mean().to_dict())
    single = G.single_genre_effect(a.train(), a.train().rating - float(train.rating.mean()), shared=False)
    got = {r["combine"]: r["rmse"] for r in G.combine_genre_effects(a.test(), single, float(train.rating.mean())).collect()}
    known = test.genres.dropna().map(lambda g: [want[x] for x in g.split("|") if x in want])
    known = known[known.map(len) > 0]
    for combine, f in (("mean", np.mean), ("sum", np.sum)):
        assert got[combine] == pytest.approx(rmse(test.rating[known.index] - train.rating.mean() - known.map(f)))


def test_significance_of_terms(spark):
    rng = np.random.default_rng(2)
    d = pd.DataFrame({"user_id": rng.integers(0, 40, 500), "rating": rng.integers(1, 11, 500) / 2, "b_a": rng.normal(size=500) / 9, "b_b": rng.normal(size=500)})
    d["b_c"] = np.where(d.user_id == 7, 0.0, np.nan)
    d.loc[::9, "b_a"] = np.nan
    rows = spark.createDataFrame(d.astype(object).where(d.notna(), None), "user_id long, rating double, b_a double, b_b double, b_c double").selectExpr("*", "cast(null as double) as b_d")
    out = {r["term"]: r for r in term_significance(rows, 3.0, ["a", "b", "c", "d"]).collect()}
    have = d[d.b_a.notna()]
    for term, drop in (("a", (have.rating - 3) ** 2 - (have.rating - 3 - have.b_a) ** 2), ("b", (have.rating - 3 - have.b_a) ** 2 - (have.rating - 3 - have.b_a - have.b_b) ** 2)):
        users = (drop - drop.mean()).groupby(have.user_id).sum()
        se = np.sqrt(len(users) / (len(users) - 1) * (users**2).sum()) / len(drop)
        assert tuple(out[term])[1:] == pytest.approx((len(drop), len(users), drop.mean(), se, drop.mean() / se))
    assert (out["c"]["n_users"], out["c"]["gain"], out["c"]["se"], out["c"]["z"]) == (1, 0.0, None, None)
    assert tuple(out["d"]) == ("d", 0, 0, None, None, None)
