"""Rating streams over made-up files that arrive before and after a restart."""

from datetime import datetime, timedelta

from biaslab.sources.tables import RATINGS_SCHEMA
from biaslab.streaming import ratings_stream as RS

START = datetime(2005, 1, 1)


def row(user, movie, rating, days, lag=0.0):
    rated = START + timedelta(days=days)
    return user, movie, rating, None if days > 900 else int((rated - datetime(1970, 1, 1)).total_seconds()), rated + timedelta(days=lag)


WAVES = [
    [row(1, 1, 4.0, 1), row(1, 1, 4.0, 1, 2.0), row(2, 1, None, 3), row(3, 2, 5.0, 4, 31.0), row(4, 2, 5.0, 1000)],
    [row(1, 1, 4.0, 1, -0.5), row(2, 1, None, 3, 40.0), row(1, 1, 3.0, 9), row(4, 2, 5.0, 1000, 1.0), row(5, 5, 1.0, 5)],
    [row(1, 1, 4.0, 1, 5.0), row(5, 5, 1.0, 5)],
]


def test_ratings_are_written_once_beside_late_rows(spark, tmp_path):
    landing, out, progress = (f"{tmp_path}/{name}" for name in ("landing", "out", "progress"))
    for wave in WAVES:
        spark.createDataFrame(wave, RATINGS_SCHEMA).repartition(2).write.mode("append").parquet(landing)
        RS.run_late_stream(spark, landing, out, progress, batch_bytes=1)
    RS.run_late_stream(spark, landing, out, progress, batch_bytes=1)

    want = {}
    for *key, landed in (r for wave in WAVES for r in wave):
        first, copies = want.get(tuple(key), (landed, 0))
        want[tuple(key)] = min(first, landed), copies + 1
    once = [tuple(r)[:4] for r in RS.read_written_once(spark, f"{out}/ratings").collect()]
    assert len(once) == len(want) and set(once) == set(want)
    got = {tuple(r)[:4]: (r["ingested_at"], r["copies"]) for r in RS.read_dedupe(spark, f"{out}/ratings").collect()}
    assert {k: n for k, (_, n) in got.items()} == {k: n for k, (_, n) in want.items()}
    assert got[tuple(WAVES[0][0][:4])][0] == want[tuple(WAVES[0][0][:4])][0]
    late = spark.read.parquet(f"{out}/late").collect()
    assert sorted((r["user_id"], round(r["lag_days"])) for r in late) == [(2, 40), (3, 31)]


def test_live_means_move_replaced_ratings(spark, tmp_path):
    landing, out, progress = (f"{tmp_path}/{name}" for name in ("landing", "out", "progress"))
    for wave in WAVES:
        spark.createDataFrame(wave, RATINGS_SCHEMA).repartition(2).write.mode("append").parquet(landing)
        RS.run_live_means_stream(spark, landing, out, progress)
    means = {tuple(r) for r in RS.read_live_means(spark, out, "movie").collect()}
    assert means == {(1, 1, 3.0), (2, 1, 5.0), (5, 1, 1.0)}
    replaced = spark.read.parquet(f"{out}/replaced").select("batch_id", "user_id", "movie_id", "rating")
    assert {tuple(r) for r in replaced.collect()} == {(1, 1, 1, 4.0), (2, 1, 1, 3.0), (2, 5, 5, 1.0)}
