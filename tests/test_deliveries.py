"""Delivered lines: text files, loads and merges that can be repeated."""

import re

from biaslab.plans.ingest_queries import import_text_files, load_lines, load_movie_lines, load_rating_lines, merge_movie_lines, merge_rating_lines
from biaslab.workspace import update_table
from biaslab.sources import lines as L
from tests.test_stages import write_tables

SCHEMA = "source_file string, line_no long, line string"


def test_text_files_are_numbered_over_their_blocks(spark, tmp_path):
    texts = {f"f{n}.dat": [f'{i}::"Name" {i} (1990)::Drama' for i in range(1, n)] for n in (2, 40, 300)}
    for name, rows in texts.items():
        (tmp_path / name).write_text("\n".join(rows) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700b")
    try:
        got = {(r["source_file"], r["line_no"]): r["line"] for r in L.read_text_lines(spark, str(tmp_path)).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == {(name, i): line for name, rows in texts.items() for i, line in enumerate(rows, 1)}


def test_a_line_is_loaded_once(spark, tmp_path):
    rows = [("a", 1, "1::2::4::1230768000"), ("a", 2, "bad")]
    load = lambda rows: load_lines(spark, str(tmp_path), L.parse_rating_lines(spark.createDataFrame(rows, SCHEMA)))
    first = sorted(load(rows).collect())
    assert sorted(load(rows).collect()) == first and len(list(tmp_path.iterdir())) == 1
    assert load([*rows, ("b", 1, "1::3::4::1230768000")]).count() == 3
    assert spark.read.parquet(f"{tmp_path}/*/quarantined=false").count() == 2
    assert [r["reason"] for r in spark.read.parquet(f"{tmp_path}/*/quarantined=true").collect()] == ["field_count"]


def test_a_merge_updates_the_log_once(spark, tmp_path):
    log = spark.createDataFrame([(1, 2, 3.0, 1230768000), (5, 5, 1.0, 1230768000)], "user_id long, movie_id long, rating double, s long")
    log = log.selectExpr("user_id", "movie_id", "rating", "timestamp_seconds(s) as ts")

    def merge(delivery, line):
        parsed = L.parse_rating_lines(spark.createDataFrame([(delivery, 1, line)], SCHEMA))
        out = update_table(spark, str(tmp_path), delivery, lambda: log, lambda now: L.merge_rating_lines(now, parsed))
        return {(r["user_id"], r["movie_id"]): (r["rating"], r["origin"]) for r in out.collect()}

    one = merge("a", "1::2::4::1230768000")
    assert one == {(1, 2): (4.0, "a"), (5, 5): (1.0, "log")} == merge("a", "1::2::4::1230768000")
    assert merge("b", "5::5::2::1230768001") == {(1, 2): (4.0, "a"), (5, 5): (2.0, "b")}
    assert len(list(tmp_path.iterdir())) == 2


def test_merged_ratings_stay_dealt_by_user(spark):
    log = spark.sql("select 1L as user_id, 2L as movie_id, 3.0d as rating, timestamp'2009-01-01' as ts from range(9)")
    merged = L.merge_rating_lines(log, L.parse_rating_lines(spark.createDataFrame([("a", 1, "1::2::4::1230768000")], SCHEMA)))
    keys = re.findall(r"hashpartitioning\((.*?), \d+\)", merged._jdf.queryExecution().executedPlan().toString())
    assert [key for key in (re.sub(r"#\d+L?", "", key) for key in keys) if "user_id" in key] == ["user_id"]


def test_queries_keep_every_delivery(spark, tmp_path):
    write_tables(spark, tmp_path, 2)

    def deliver(file, rating, movie):
        for table, line in (("rating_lines", rating), ("movie_lines", movie)):
            spark.createDataFrame([(file, 1, line)], SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{tmp_path}/{table}.parquet")
        return [q(spark, str(tmp_path)) for q in (load_rating_lines, load_movie_lines, merge_rating_lines, merge_movie_lines)]

    assert [d.count() for d in deliver("a", "9::1::4::1230768000", "7::New (1999)::Drama")] == [1, 1, 7, 4]
    lines, catalog, log, movies = deliver("b", "9::2::5::1230768000", "8::Newer (2001)::Drama")
    assert {r["source_file"] for r in lines.collect()} == {"a", "b"} == {r["source_file"] for r in catalog.collect()}
    assert {(r["movie_id"], r["rating"], r["origin"]) for r in log.where("user_id = 9").collect()} == {(1, 4.0, "a"), (2, 5.0, "b")}
    assert {7, 8} < {r["movie_id"] for r in movies.collect()}


def test_text_files_become_one_table(spark, tmp_path):
    title = 'A "B"\\, c\r d \u00c9\u2028 e (1990)'
    (tmp_path / "m.dat").write_bytes(f"1::{title}::Drama|War\n2::No year::\n3::a::b::c\n".encode())
    (tmp_path / "r.dat").write_bytes(b"5::1::4.5::1230768000\n5::1::4.5::1230768000\n5::2::3::1230768000\n6::3::1::1230768000\n6::1::9::1230768000\n")
    load = lambda: import_text_files(spark, f"{tmp_path}/r.dat", f"{tmp_path}/m.dat", f"{tmp_path}/tables")
    want = [(5, 1, 4.5, title[:-7], 1990, "Drama|War")] * 2 + [(5, 2, 3.0, "No year", None, None), (6, 3, 1.0, None, None, None)]
    for _ in range(2):
        assert sorted(map(tuple, load().drop("ts").collect()), key=repr) == want
    bad = {t: [r["reason"] for r in spark.read.parquet(f"{tmp_path}/tables/{t}/*/quarantined=true").collect()] for t in ("ratings", "movies")}
    assert bad == {"ratings": ["bad_rating"], "movies": ["field_count"]}
