"""Joint penalised fit of movie and user biases by conjugate gradients.

Minimises sum (r - mu - b_movie - b_user)^2 + lm * sum b_movie^2 + lu * sum b_user^2. For given
movie biases the best user biases follow directly, so only the movie biases are unknown. Their
equations S b = v have a symmetric S whose eigenvalues are at least lm. A remaining residual
S b - v of length e therefore proves that every movie bias is within e / lm of the minimiser, and
every user bias, a weighted mean of movie biases, within the same distance. One step costs one
pass from movies to users and back. The ratings are dealt out once by movie and once by user and
kept so; the steps only move effects and sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biaslab.operators import effects as E

# A movie with more ratings than this is dealt over several tasks.
PART_ROWS = 1_000_000


def kept_by(rows: DataFrame, *keys: str) -> DataFrame:
    """`rows` dealt out by `keys` and kept by the executors, so that joins on these keys don't shuffle them."""
    conf = rows.sparkSession.conf
    parts = conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum", None) or conf.get("spark.sql.shuffle.partitions")
    kept = rows.repartition(int(parts), *keys).persist()
    # Spark knows how rows are dealt out once they are there.
    kept.count()
    return kept


def backfit(
    train: DataFrame,
    mu: float,
    movie_lambda: float = E.MOVIE_LAMBDA,
    user_lambda: float = E.USER_LAMBDA,
    tol: float = 1e-8,
    max_iter: int = 200,
    part_rows: int = PART_ROWS,
) -> tuple[DataFrame, DataFrame, int]:
    """Returns (movies: movie_id, b_movie), (users: user_id, b_user), steps.

    Every value is within `tol` of the minimiser; both penalties must be positive."""
    n = F.count(F.lit(1))
    r = F.col("rating") - F.lit(mu)
    users = train.groupBy("user_id").agg((n + F.lit(user_lambda)).alias("w"), F.sum(r).alias("r")).checkpoint()
    movies = train.groupBy("movie_id").agg(
        (n + F.lit(movie_lambda)).alias("d"), F.sum(r).alias("v"), F.ceil(n / part_rows).cast("int").alias("parts")
    ).checkpoint()
    rows = train.select("user_id", "movie_id")
    of_users = kept_by(rows, "user_id")
    # At most one movie for every `part_rows` ratings, so this table stays small.
    heavy = F.broadcast(movies.where("parts > 1").select("movie_id", "parts"))
    part = F.coalesce(F.pmod(F.hash("user_id"), "parts"), F.lit(0)).alias("part")
    of_movies = kept_by(rows.join(heavy, "movie_id", "left").select("user_id", "movie_id", part), "movie_id", "part")

    def by_users(value: DataFrame) -> DataFrame:
        """Per movie: the sum over its ratings of value / w of the rating's user."""
        u = value.select("user_id", (F.col("sum") / F.col("w")).alias("u"))
        return of_users.join(u, "user_id").groupBy("movie_id").agg(F.sum("u").alias("sum"))

    def by_movies(value: DataFrame, column: str) -> DataFrame:
        """Per user: the sum over its ratings of the `column` of the rating's movie, with w and r."""
        every = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
        met = of_movies.join(value.select("movie_id", every, column), ["movie_id", "part"])
        return met.groupBy("user_id").agg(F.sum(column).alias("sum")).join(users, "user_id")

    start = by_users(users.withColumn("sum", F.col("r")))
    # res: what the equations still lack; p: the direction of the next step.
    res = F.col("v") - F.col("sum")
    state = movies.join(start, "movie_id").select("movie_id", "parts", "d", F.lit(0.0).alias("b"), res.alias("res"), (res / F.col("d")).alias("p")).checkpoint()
    dot = lambda df, *pairs: [x or 0.0 for x in df.agg(*[F.sum(a * b) for a, b in pairs]).first()]
    c = F.col
    length, rz = dot(state, (c("res"), c("res")), (c("res"), c("res") / c("d")))
    steps = 0
    while length**0.5 > tol * movie_lambda:
        if steps == max_iter:
            raise RuntimeError(f"effects may still change by {length**0.5 / movie_lambda:g} after {max_iter} steps")
        back = by_users(by_movies(state, "p"))
        moved = state.join(back, "movie_id").withColumn("sp", c("d") * c("p") - c("sum")).drop("sum").checkpoint()
        alpha = rz / dot(moved, (c("p"), c("sp")))[0]
        moved = moved.withColumn("b", c("b") + alpha * c("p")).withColumn("res", c("res") - alpha * c("sp"))
        length, new = dot(moved, (c("res"), c("res")), (c("res"), c("res") / c("d")))
        state = moved.select("movie_id", "parts", "d", "b", "res", (c("res") / c("d") + (new / rz) * c("p")).alias("p"))
        rz, steps = new, steps + 1
    movies = state.select("movie_id", "parts", c("b").alias("b_movie")).checkpoint()
    users = by_movies(movies, "b_movie").select("user_id", ((c("r") - c("sum")) / c("w")).alias("b_user")).checkpoint()
    for kept in (of_users, of_movies):
        kept.unpersist()
    return movies.drop("parts"), users, steps
