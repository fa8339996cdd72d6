"""Written stages follow the input and outlive the session's own folder."""

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from biaslab.operators.backfit import backfit
from biaslab.operators.curves import _poisson_cdf
from biaslab.operators.profile import activity_histogram
from biaslab.plans import core_queries, model_queries
from biaslab.plans.analysis import analysis_for
from biaslab.session import PART_BYTES, configure
from biaslab.workspace import Workspace


def write_tables(spark, folder, users: int) -> None:
    rows = [(u, m, 3.0 + (u + m) % 3, 1_100_000_000 + u * 10 + m, datetime(2005, 1, 1)) for u in range(users) for m in range(1, 4)]
    spark.createDataFrame(rows, "user_id long, movie_id long, rating double, rated_s long, ingested_at timestamp").coalesce(1).write.mode("overwrite").parquet(f"{folder}/movie_ratings.parquet")
    spark.createDataFrame([(m, f"Name {m} (1990)", "Drama") for m in range(1, 4)], "movie_id long, title string, genres string").coalesce(1).write.mode("overwrite").parquet(f"{folder}/movies.parquet")


def test_replaced_input_gives_new_results(spark, tmp_path):
    write_tables(spark, tmp_path, 4)
    assert core_queries.clean_ratings(spark, str(tmp_path)).count() == 12
    write_tables(spark, tmp_path, 7)
    assert core_queries.clean_ratings(spark, str(tmp_path)).count() == 21


def test_split_rows_meet_the_catalog_only_where_it_is_used(spark, tmp_path):
    write_tables(spark, tmp_path, 30)
    a = analysis_for(spark, str(tmp_path))
    plan = lambda df: df._jdf.queryExecution().optimizedPlan().toString()
    for rows in (a.train(), a.test(), a.dev(), a.holdout()):
        assert "Join" not in plan(rows.groupBy("movie_id").agg(F.avg("rating")))
        assert "Join" in plan(rows.groupBy("genres").count())
    assert {(r["name"], r["year"], r["genres"]) for r in a.dev().collect()} == {(f"Name {m}", 1990, "Drama") for m in range(1, 4)}
    assert {(r["user_id"], r["movie_id"]) for r in a.inner_table.collect()} == {(r["user_id"], r["movie_id"]) for r in a.dev().collect()}


def test_curves_are_compared_in_one_pass(spark):
    rows = spark.createDataFrame([(1, 4.0, 0.5, 1.0, 0.0)], "id int, rating double, linear double, loess double, knn double")
    out = model_queries._compare(rows.join(rows.select("id"), "id"), F.lit(3.0))
    assert "Join" not in out._jdf.queryExecution().optimizedPlan().toString()
    assert {(r["method"], r["rmse"], r["best"]) for r in out.collect()} == {("linear", 0.5, False), ("loess", 0.0, True), ("knn", 1.0, False)}


def test_model_tables_are_listed_beside_a_saved_model(spark, tmp_path):
    write_tables(spark, tmp_path, 30)
    ws = analysis_for(spark, str(tmp_path)).ws
    Workspace(spark, ws.path("models/final")).write(spark.range(1), "settings")
    rows = {r["table"]: r["rows"] for r in model_queries.persist_model_tables(spark, str(tmp_path)).collect()}
    assert "models" not in rows
    assert rows["holdout_split"] == rows["clean_ratings"] == 90


def test_a_table_without_its_marker_is_written_again(spark, tmp_path):
    ws = Workspace(spark, str(tmp_path))
    (tmp_path / "partial").mkdir()
    assert not ws.exists("partial")
    ws.write(spark.range(3).toDF("x"), "whole")
    assert ws.exists("whole") and ws.read("whole").count() == 3


def test_a_fit_that_does_not_converge_raises(spark):
    train = spark.createDataFrame([(u, m, float((u * m) % 5)) for u in range(1, 5) for m in range(1, 5) if u != m + 1], "user_id long, movie_id long, rating double")
    with pytest.raises(RuntimeError, match="still change"):
        backfit(train, 2.0, tol=0.0, max_iter=1)


def test_bootstrap_weights_have_no_cut():
    cdf = _poisson_cdf()
    assert math.isclose(cdf[0], math.exp(-1)) and 1 - cdf[-1] < 1e-15


def test_equal_counts_keep_all_bins(spark):
    clean = spark.createDataFrame([(u, m) for u in range(3) for m in range(3)], "user_id long, movie_id long")
    out = activity_histogram(clean).groupBy("entity").agg(F.count("*").alias("bins"), F.sum("count").alias("n")).collect()
    assert {(r["bins"], r["n"]) for r in out} == {(25, 3)}


def test_shuffles_have_more_parts_for_larger_inputs(spark):
    parts = lambda: spark.range(100).groupBy(F.col("id") % 7).count()._jdf.queryExecution().executedPlan().toString()
    configure(spark, PART_BYTES)
    assert "hashpartitioning(" in parts() and ", 9)" not in parts()
    configure(spark, 8 * PART_BYTES + 1)
    try:
        assert ", 9)" in parts()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.initialPartitionNum")


def test_rows_meet_movies_and_users_once(spark, tmp_path):
    write_tables(spark, tmp_path, 30)
    fit = analysis_for(spark, str(tmp_path)).inner_fit
    rows = fit.with_rate(fit.score_rows).select("rating", "b_movie", "b_user", "b_rate")
    joins = [line for line in rows._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join" in line]
    assert len(joins) == 2 and rows.count() == fit.with_biases(fit.score_rows).count() > 0


def test_written_tables_leave_the_time_format_of_the_session(spark, tmp_path):
    usual = spark.conf.get("spark.sql.parquet.outputTimestampType")
    table = Workspace(spark, str(tmp_path)).write(spark.sql("select timestamp'2005-01-01 10:00:00' as ts"), "times")
    assert table.first()["ts"] == datetime(2005, 1, 1, 10)
    assert spark.conf.get("spark.sql.parquet.outputTimestampType") == usual
