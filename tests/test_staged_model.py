"""The staged additive model against a pandas calculation of every term."""

import numpy as np
import pandas as pd
import pytest

from biaslab.operators.model import AdditiveFit
from biaslab.plans.model_queries import _score
from biaslab.workspace import Workspace

DAY = 86400


def nearest_mean(x, y, at, k=5):
    far = np.abs(x - at)
    return y[far <= np.sort(far)[min(k, len(x)) - 1]].mean()


def test_every_term_matches_pandas(spark, tmp_path):
    rng = np.random.default_rng(4)
    pairs = rng.permutation(30 * 25)[:600]
    d = pd.DataFrame({"user_id": pairs // 25, "movie_id": pairs % 25, "rating": rng.integers(1, 11, 600) / 2, "s": 1_200_000_000 + rng.integers(0, 150 * DAY, 600)})
    d["year"], d["genres"] = 1980 + d.movie_id % 17, np.array(["A", "B|C", "D"])[d.movie_id % 3]
    rows = spark.createDataFrame(d).selectExpr("*", "timestamp_seconds(s) as ts", "cast(s % 5 = 0 as boolean) as held")
    fit = AdditiveFit(rows.where("not held"), rows.where("held"), Workspace(spark, str(tmp_path)), "t", min_support=150, as_of_year=2020).fit()

    d["week"] = (d.s + DAY // 2) // (7 * DAY) * 7 * DAY + 3 * DAY
    t = d[d.s % 5 > 0].copy()
    left = t.rating - t.rating.mean()
    terms = {}
    for key, penalty in (("movie_id", 2.3), ("user_id", 4.8)):
        g = left.groupby(t[key])
        terms[key] = g.sum() / (g.count() + penalty)
        left = left - t[key].map(terms[key])
    count = t.groupby("movie_id").size()
    rate = count / (2020 - t.groupby("movie_id").year.first())
    mean = left.groupby(t.movie_id).mean()
    curve = pd.Series([nearest_mean(rate.values, mean.values, x) for x in rate], rate.index)
    left = left - t.movie_id.map(curve)
    weekly = left.groupby(t.week).mean()
    dates = pd.Series({w: nearest_mean(weekly.index.values, weekly.values, w) for w in d.week.unique()})
    left = left - t.week.map(dates)
    genres = left.groupby(t.genres).mean()[t.groupby("genres").size() >= 150]
    assert 0 < len(genres) < 3

    table = lambda frame, key, value: frame.toPandas().set_index(key)[value].to_dict()
    assert table(fit.movies, "movie_id", "b_movie") == pytest.approx(terms["movie_id"].to_dict())
    assert table(fit.users, "user_id", "b_user") == pytest.approx(terms["user_id"].to_dict())
    assert table(fit.rate, "movie_id", "b_rate") == pytest.approx(curve.to_dict(), abs=1e-9)
    assert table(fit.date.selectExpr("unix_seconds(week) as w", "b_date"), "w", "b_date") == pytest.approx(dates.to_dict(), abs=1e-9)
    assert table(fit.genres, "genres", "b_genres") == pytest.approx(genres.to_dict(), abs=1e-9)

    h = d[d.s % 5 == 0]
    pred = t.rating.mean() + h.movie_id.map(terms["movie_id"]) + h.user_id.map(terms["user_id"]) + h.movie_id.map(curve) + h.week.map(dates) + h.genres.map(genres)
    score = _score(fit).first()
    assert (score["n_holdout"], score["n_scored"]) == (len(h), pred.notna().sum())
    assert score["rmse"] == pytest.approx(np.sqrt(((h.rating - pred) ** 2).mean()))
