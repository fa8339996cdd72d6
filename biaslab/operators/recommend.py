"""Top-n unrated movies per user under the bias model, without scoring every user-movie pair.

With score = mu + b_movie + b_user, a user's order of candidate movies is the global
order of b_movie (ties to the smaller id), so the answer is the first n movies of that
order the user has not rated. A user who rated c catalogued movies needs at most the
first n + c of the global order: the candidate rows are linear in the ratings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from biaslab.operators.effects import MOVIE_LAMBDA
from biaslab.operators.ranking import running_count
from biaslab.workspace import written

SALTS = 32
RANKINGS = ["most_rated", "plain", "shrunk"]


def top_unrated(
    rated: DataFrame, movies: DataFrame, users: DataFrame, mu: float, n: int = 10
) -> DataFrame:
    """rated: user_id, movie_id. movies: movie_id, b_movie (candidates). users: user_id, b_user.

    Returns user_id, rank, movie_id, score for every user of `users`.
    """
    order = running_count(
        movies.select("movie_id", "b_movie", F.lit(1).alias("_one")),
        [],
        [F.desc("b_movie"), F.asc("movie_id")],
        "_one",
        "g",
    ).select("movie_id", "b_movie", "g")
    known = rated.join(movies.select("movie_id"), "movie_id", "left_semi")
    c = known.groupBy("user_id").agg(F.count(F.lit(1)).alias("c"))
    u = users.join(c, "user_id", "left").withColumn("c", F.coalesce(F.col("c"), F.lit(0)))
    cand = u.select("user_id", "b_user", F.explode(F.sequence(F.lit(1), F.col("c") + F.lit(n))).alias("g"))
    cand = cand.join(order, "g").join(known, ["user_id", "movie_id"], "left_anti")
    # two-level top-n: first within (user, salt) so a heavy user's rows spread over tasks
    salted = cand.withColumn("_salt", F.pmod(F.col("g"), F.lit(SALTS)))
    first = salted.withColumn("_r", F.row_number().over(Window.partitionBy("user_id", "_salt").orderBy("g")))
    first = first.where(F.col("_r") <= n)
    final = first.withColumn("rank", F.row_number().over(Window.partitionBy("user_id").orderBy("g")))
    return final.where(F.col("rank") <= n).select(
        "user_id", F.col("rank").cast("int"), "movie_id",
        (F.lit(mu) + F.col("b_movie") + F.col("b_user")).alias("score"),
    )


def movie_rankings(train: DataFrame, movie_lambda: float = MOVIE_LAMBDA) -> DataFrame:
    """ranking, movie_id, position (from 1) by rating count, mean rating and shrunk movie effect.

    Equal values rank by movie_id. Half stars are counted as whole numbers, and each value is one
    division of exact numbers, so values that are equal in exact arithmetic are equal here."""
    movies = train.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"), F.sum((2 * F.col("rating")).cast("long")).alias("s"))
    movies = written(movies)
    n, s = movies.agg(F.sum("n"), F.sum("s")).first()
    above = F.col("s").cast("decimal(19,0)") * F.lit(n or 0).cast("decimal(19,0)") - F.col("n").cast("decimal(19,0)") * F.lit(s or 0).cast("decimal(19,0)")
    # The count plus the penalty, in thousandths.
    weight = F.col("n") * 1000 + F.lit(round(movie_lambda * 1000))
    values = [F.col("n").cast("double"), F.col("s") / F.col("n"), above.cast("double") / weight]
    rows = movies.select("movie_id", F.lit(1).alias("one"), F.inline(F.array(*[F.struct(F.lit(r).alias("ranking"), v.alias("value")) for r, v in zip(RANKINGS, values)])))
    return running_count(rows, ["ranking"], [F.desc("value"), F.asc("movie_id")], "one", "position").select("ranking", "movie_id", "position")


def evaluate_rankings(train: DataFrame, test: DataFrame, k: int = 10, liked: float = 4.0) -> DataFrame:
    """ranking, n_users, hits, precision, recall of lists of the k first movies new to each user.

    A liked test movie is on its user's list if fewer than k movies before it are new to the user:
    its position less the user's train movies before it. So no list is ever made, and only movies
    within k plus the user's train count of the top are looked at."""
    positions = written(movie_rankings(train))
    movies = positions.select("movie_id").distinct().count()
    wanted = test.where(F.col("rating") >= liked).select("user_id", "movie_id")
    users = wanted.groupBy("user_id").agg(F.count(F.lit(1)).alias("liked"))
    users = users.join(train.groupBy("user_id").agg(F.count(F.lit(1)).alias("known")), "user_id", "left").fillna(0, ["known"])
    users = written(users)
    seen = train.select("user_id", "movie_id", F.lit(1).alias("old")).unionByName(wanted.withColumn("old", F.lit(0)))
    seen = seen.join(users, "user_id").join(positions, "movie_id").where(F.col("position") <= F.col("known") + k)
    # A user has at most one row for each movie.
    before = Window.partitionBy("ranking", "user_id").orderBy("position").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hit = seen.withColumn("new", F.col("position") - F.sum("old").over(before)).where((F.col("old") == 0) & (F.col("new") <= k))
    hits = hit.groupBy("ranking").agg(F.count(F.lit(1)).alias("hits"), F.sum(1 / F.col("liked")).alias("found"))
    entries = F.sum(F.least(F.lit(k), F.lit(movies) - F.col("known"))).alias("entries")
    totals = users.agg(F.count(F.lit(1)).alias("n_users"), entries).select("*", F.explode(F.array(*map(F.lit, RANKINGS))).alias("ranking"))
    found = totals.join(hits, "ranking", "left").fillna(0, ["hits", "found"])
    return found.select(
        "ranking", "n_users", "hits", F.try_divide("hits", "entries").alias("precision"), F.try_divide("found", "n_users").alias("recall"),
    )
