"""Sketched profiles stay within their stated error of the exact values."""

import os

from biaslab.operators.profile import approx_distinct_raters
from biaslab.plans import profile_queries as P
from biaslab.plans.core_queries import clean_ratings
from tests.compare import duck


def test_sketches_within_bounds(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    con = duck(data_dir)
    exact = dict(con.execute(
        "SELECT movie_id, count(DISTINCT user_id) FROM movie_ratings GROUP BY movie_id").fetchall())
    for r in P.approx_distinct_raters(spark, data_dir).collect():
        assert abs(r["raters"] - exact[r["movie_id"]]) <= 0.05 * exact[r["movie_id"]]
    prof = P.approx_dataset_profile(spark, data_dir).first()
    nu, nm, n = con.execute(
        "SELECT count(DISTINCT user_id), count(DISTINCT movie_id), count(*) FROM movie_ratings").fetchall()[0]
    assert prof["n_rows"] == n
    assert abs(prof["n_users"] - nu) <= 0.05 * nu and abs(prof["n_movies"] - nm) <= 0.05 * nm
    clean = P.ratings_per_user(spark, data_dir)
    assert clean.count() > 0
    ratings = sorted(r[0] for r in clean_ratings(spark, data_dir).select("rating").collect())
    m = len(ratings)
    for r in P.approx_rating_quartiles(spark, data_dir).collect():
        lo = sum(1 for v in ratings if v < r["value"])
        hi = sum(1 for v in ratings if v <= r["value"])
        target = r["p"] * m
        assert lo - 0.01 * m <= target <= hi + 0.01 * m


def test_few_raters_are_counted_exactly(spark):
    # 40 movies with 300 raters each, every rating logged twice
    rows = spark.range(40 * 300 * 2).selectExpr("id % 40 as movie_id", "id % 12000 * 7919 as user_id")
    assert {(r["n_rows"], r["raters"]) for r in approx_distinct_raters(rows).collect()} == {(600, 300)}
