"""A saved model scores ratings in another process as a plain calculation from its tables does."""

import os
import subprocess
import sys

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from biaslab.operators.model import AdditiveFit
from biaslab.operators.saved_model import SavedModel, score_report
from biaslab.workspace import Workspace

DAY = 86400
SCORE = """
import sys
from biaslab.operators.saved_model import SavedModel
from biaslab.session import local_session
spark = local_session(cores=2, shuffle_partitions=2)
model = SavedModel.load(spark, sys.argv[1], "m")
rows = spark.read.parquet(sys.argv[2])
model.score(rows).write.parquet(sys.argv[3])
"""


@pytest.fixture(scope="module")
def saved(spark, tmp_path_factory):
    """A model of made-up ratings: movie 0 has no year, genre C has too few ratings."""
    folder = str(tmp_path_factory.mktemp("model"))
    rng = np.random.default_rng(3)
    pairs = rng.permutation(30 * 20)[:500]
    d = pd.DataFrame({"user_id": pairs // 20, "movie_id": pairs % 20, "rating": rng.integers(1, 11, 500) / 2, "s": 1_200_000_000 + rng.integers(0, 90 * DAY, 500)})
    d["year"] = (1980 + d.movie_id).where(d.movie_id > 0)
    d["genres"] = np.where(d.movie_id == 1, "C", np.where(d.movie_id % 2, "A", "B"))
    rows = spark.createDataFrame(d).selectExpr("user_id", "movie_id", "rating", "cast(nullif(year, 'NaN') as int) as year", "genres", "timestamp_seconds(s) as ts")
    fit = AdditiveFit(rows, rows.where("false"), Workspace(spark, f"{folder}/fit"), "t", min_support=50, as_of_year=2020)
    return fit, folder, SavedModel.save(fit, folder, "m")


def test_another_process_scores_with_the_saved_model(spark, saved, tmp_path):
    fit, folder, model = saved
    # Made-up ratings to score: known pairs, weeks long after the fit, and keys that the model lacks.
    new = [(5, 3, "A", 0), (5, 3, "A", 900), (6, 4, "B", 20), (99, 99, None, 1), (99, 3, "A", 1), (5, 0, "B", 1), (5, 1, "C", 1), (5, 3, None, 1)]
    rows = spark.createDataFrame([(u, m, 4.0, g, 1_200_000_000 + d * DAY) for u, m, g, d in new], "user_id long, movie_id long, rating double, genres string, s long")
    rows = rows.selectExpr("*", "timestamp_seconds(s) as ts")
    rows.write.parquet(f"{tmp_path}/new")
    env = os.environ | {"PYTHONPATH": os.pathsep.join(sys.path)}
    subprocess.run([sys.executable, "-c", SCORE, folder, f"{tmp_path}/new", f"{tmp_path}/out"], env=env, check=True, timeout=300)
    out = spark.read.parquet(f"{tmp_path}/out")
    got = {(r["user_id"], r["movie_id"], r["genres"], (r["s"] - 1_200_000_000) // DAY): (r["pred"], r["missing"]) for r in out.collect()}

    terms = {c: dict(fit.long_table().where(f"component = '{c}'").select("key", "value").collect()) for c in ("movie", "user", "rate", "genres")}
    points = fit.date_xy().toPandas()
    for (user, movie, genres, day), (pred, missing) in got.items():
        week = (1_200_000_000 + day * DAY + DAY // 2) // (7 * DAY) * 7 * DAY + 3 * DAY
        far = (points.x - week).abs()
        date = points.y[far <= far.sort_values().iloc[4]].mean()
        found = [terms["movie"].get(str(movie)), terms["user"].get(str(user)), terms["rate"].get(str(movie)), terms["genres"].get(genres)]
        lacking = [name for name, value in zip(["movie", "user", "rate", "genres"], found) if value is None]
        assert missing == (lacking[0] if lacking else None)
        assert pred == (None if lacking else pytest.approx(fit.mu + sum(found) + date))
    assert {m for _, m in got.values()} == {None, "movie", "user", "rate", "genres"}
    report = score_report(out).first()
    assert (report["n_rows"], report["n_scored"], report["coverage"], report["no_genres"]) == (8, 3, 3 / 8, 2)


def test_a_name_is_written_once(spark, saved):
    fit, folder, model = saved
    with pytest.raises(FileExistsError):
        SavedModel.save(fit, folder, "m")
    with pytest.raises(LookupError):
        SavedModel.load(spark, folder, "other")
    assert SavedModel.saved_or_loaded(fit, folder, "m").mu == model.mu


def test_scoring_finds_the_weeks_in_one_pass(spark, saved):
    seen = spark.sparkContext.accumulator(0)

    def read(s):
        seen.add(1)
        return s

    rows = spark.createDataFrame([(5, 3, 4.0, "A", 1_200_000_000)], "user_id long, movie_id long, rating double, genres string, s long")
    saved[2].score(rows.withColumn("ts", F.timestamp_seconds(F.udf(read, "long").asNondeterministic()("s"))))
    assert seen.value == 1
