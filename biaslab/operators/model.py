"""The staged additive model: mu, shrunk movie and user biases, rate, date and genre effects.

    pred = mu + b_movie + b_user + b_rate(rate of the movie) + b_date(week) + b_genres

Each stage is fitted on the fitting rows only, on the residual the earlier stages leave,
and written to the workspace as its own table before the next stage reads it. A fit
that stops part way resumes from the stages already written; chosen neighbour counts
are stored with the model, so a restart never redraws them. The fitting rows meet the user biases
once and the movies' effects once; both times only what later stages need is written. Scoring rows contribute
only the weeks at which the date curve is evaluated, never a fitted value.
"""

from __future__ import annotations

import hashlib
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biaslab.functions import columns as C
from biaslab.operators import curves as CV
from biaslab.operators import effects as E
from biaslab.operators import genres as G
from biaslab.operators.profile import AS_OF_YEAR
from biaslab.workspace import Workspace, written

STAGES = ["mu", "movie", "user", "rate_points", "k_rate", "rate", "date_points", "k_date", "date", "genres"]


class StopFit(Exception):
    """Raised when a fit is asked to stop after a given stage."""


class AdditiveFit:
    """Fit of the additive model on `fit_rows`, evaluated for `score_rows`.

    k_rate / k_date: a fixed neighbour count, or None to choose it by bootstrap.
    catalog: year and genres by movie_id; without it they are taken from the fitting rows.
    """

    def __init__(
        self,
        fit_rows: DataFrame,
        score_rows: DataFrame,
        ws: Workspace,
        prefix: str,
        k_rate: int | None = 5,
        k_date: int | None = 5,
        movie_lambda: float = E.MOVIE_LAMBDA,
        user_lambda: float = E.USER_LAMBDA,
        min_support: int = G.MIN_SUPPORT,
        as_of_year: int = AS_OF_YEAR,
        stop_after: str | None = None,
        catalog: DataFrame | None = None,
    ):
        self.fit_rows = fit_rows
        self.score_rows = score_rows
        self.ws = ws
        # A fit with other settings must never pick up this one's tables.
        settings = (k_rate, k_date, movie_lambda, user_lambda, min_support, as_of_year)
        self.prefix = f"{prefix}_{hashlib.sha1(repr(settings).encode()).hexdigest()[:10]}"
        self._k_rate = k_rate
        self._k_date = k_date
        self.movie_lambda = movie_lambda
        self.user_lambda = user_lambda
        self.min_support = min_support
        self.as_of_year = as_of_year
        self.stop_after = stop_after
        if catalog is None:
            catalog = fit_rows.groupBy("movie_id").agg(*[F.first(c, ignorenulls=True).alias(c) for c in ("year", "genres")])
        self.catalog = catalog.select("movie_id", "year", "genres")

    def _stage(self, name: str, build, label: str | None = None) -> DataFrame:
        df = self.ws.stage(f"{self.prefix}_{name}", build)
        if self.stop_after == (label or name):
            raise StopFit(name)
        return df

    @cached_property
    def mu(self) -> float:
        t = self._stage("mu", lambda: self.fit_rows.agg(F.avg("rating").cast("double").alias("mu")))
        return t.first()["mu"]

    @cached_property
    def movies(self) -> DataFrame:
        return self._stage("movie", lambda: E.movie_effect(self.fit_rows, self.mu, self.movie_lambda))

    @cached_property
    def users(self) -> DataFrame:
        return self._stage("user", lambda: E.user_effect(self.fit_rows, self.mu, self.movies, self.user_lambda))

    def with_biases(self, rows: DataFrame) -> DataFrame:
        return rows.join(self.movies.select("movie_id", "b_movie"), "movie_id").join(
            self.users.select("user_id", "b_user"), "user_id"
        )

    @cached_property
    def user_residuals(self) -> DataFrame:
        """Per fitted rating: its movie, its week, and what mean and user bias leave of it."""

        def build():
            r = self.fit_rows.select("user_id", "movie_id", "rating", C.round_to_week("ts").alias("week"))
            return r.join(self.users.select("user_id", "b_user"), "user_id").select(
                "movie_id", "week", (F.col("rating") - F.lit(self.mu) - F.col("b_user")).alias("residual")
            )

        return self.ws.stage(f"{self.prefix}_user_residuals", build)

    @cached_property
    def rate_points(self) -> DataFrame:
        """Per fitted movie: n, year, rate = n / (as_of_year - year), mean residual after biases."""

        def build():
            g = self.user_residuals.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"), F.avg("residual").alias("_r"))
            g = g.join(self.movies.select("movie_id", "b_movie"), "movie_id").join(self.catalog, "movie_id", "left")
            g = g.withColumn("residual", F.col("_r") - F.col("b_movie"))
            years = F.lit(self.as_of_year) - F.col("year")
            return g.select(
                "movie_id", F.col("n").cast("long"), F.col("year").cast("int"),
                F.when(years > 0, F.col("n") / years).alias("rate"), "residual",
            )

        return self._stage("rate_points", build)

    def rate_xy(self) -> DataFrame:
        return self.rate_points.where(F.col("rate").isNotNull()).select(
            F.col("movie_id").alias("id"), F.col("rate").alias("x"), F.col("residual").alias("y")
        )

    @cached_property
    def k_rate(self) -> int:
        if self._k_rate is not None:
            return self._k_rate
        t = self._stage("k_rate", lambda: _k_table(CV.tune_knn_bootstrap(self.rate_xy())[0], self.fit_rows))
        return int(t.first()["k"])

    @cached_property
    def rate(self) -> DataFrame:
        """Per movie with a rate: b_rate, the kNN curve of residual against rate at its rate."""

        def build():
            fit = CV.knn_curve(self.rate_xy(), self.k_rate)
            return fit.select(F.col("id").alias("movie_id"), F.col("x").alias("rate"), F.col("fitted").alias("b_rate"))

        return self._stage(f"rate_k{self.k_rate}", build, "rate")

    @cached_property
    def rated_movies(self) -> DataFrame:
        """b_movie and b_rate of the movies with a rate, so that rows meet both at once."""
        return written(self.movies.select("movie_id", "b_movie").join(self.rate.select("movie_id", "b_rate"), "movie_id"))

    def with_rate(self, rows: DataFrame) -> DataFrame:
        return rows.join(self.rated_movies, "movie_id").join(self.users.select("user_id", "b_user"), "user_id")

    @cached_property
    def week_sums(self) -> DataFrame:
        """Per genre string and week of fitted rows with a rate: n and summed residual after biases and rate."""

        def build():
            effects = self.rated_movies.join(self.catalog, "movie_id", "left").select("movie_id", "genres", (F.col("b_movie") + F.col("b_rate")).alias("b"))
            r = self.user_residuals.join(written(effects), "movie_id")
            return r.groupBy("genres", "week").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("residual") - F.col("b")).alias("s"))

        return self.ws.stage(f"{self.prefix}_week_sums_k{self.k_rate}", build)

    @cached_property
    def date_points(self) -> DataFrame:
        """Per week of fitted rows with a rate: n and mean residual after biases and rate."""

        def build():
            return self.week_sums.groupBy("week").agg(
                F.sum("n").cast("long").alias("n"), (F.sum("s") / F.sum("n")).alias("residual")
            )

        return self._stage(f"date_points_k{self.k_rate}", build, "date_points")

    def date_xy(self) -> DataFrame:
        return self.date_points.select(
            F.unix_seconds("week").alias("id"), F.unix_seconds("week").cast("double").alias("x"), F.col("residual").alias("y")
        )

    @cached_property
    def k_date(self) -> int:
        if self._k_date is not None:
            return self._k_date
        t = self._stage("k_date", lambda: _k_table(CV.tune_knn_bootstrap(self.date_xy())[0], self.fit_rows))
        return int(t.first()["k"])

    def weeks(self) -> DataFrame:
        """Every week that fitting or scoring rows fall in (as epoch seconds x0)."""
        w = self.fit_rows.select(C.week_start_seconds("ts").alias("s")).unionByName(
            self.score_rows.select(C.week_start_seconds("ts").alias("s"))
        )
        return w.distinct().select(F.col("s").cast("double").alias("x0"))

    @cached_property
    def date(self) -> DataFrame:
        """Per week of fitting or scoring rows: b_date, the kNN curve of weekly residual."""

        def build():
            fit = CV.knn_at(self.date_xy().select("x", "y"), self.weeks(), self.k_date)
            return fit.select(F.timestamp_seconds(F.col("x0").cast("long")).alias("week"), F.col("fitted").alias("b_date"))

        return self._stage(f"date_k{self.k_rate}_{self.k_date}", build, "date")

    def with_date(self, rows: DataFrame) -> DataFrame:
        return self.with_rate(rows).withColumn("week", C.round_to_week("ts")).join(self.date, "week")

    def residual_all(self) -> F.Column:
        return (
            F.col("rating") - F.lit(self.mu) - F.col("b_movie") - F.col("b_user") - F.col("b_rate") - F.col("b_date")
        )

    @cached_property
    def genres(self) -> DataFrame:
        """Per supported genre string: n and mean residual after every earlier effect."""

        def build():
            left = F.col("s") - F.col("n") * F.col("b_date")
            g = self.week_sums.where("genres is not null").join(self.date, "week").groupBy("genres").agg(
                F.sum("n").cast("long").alias("n"), (F.sum(left) / F.sum("n")).alias("b_genres")
            )
            return g.where(F.col("n") >= F.lit(self.min_support))

        return self._stage(f"genres_k{self.k_rate}_{self.k_date}_s{self.min_support}", build, "genres")

    def fit(self) -> "AdditiveFit":
        """Fit every stage in order (each is written once; written ones are reused)."""
        for name in ["mu", "movies", "users", "rate_points", "k_rate", "rate", "date_points", "k_date", "date", "genres"]:
            getattr(self, name)
        return self

    def predict(self, rows: DataFrame) -> DataFrame:
        """rows with every term and pred; rows lacking any term are left out."""
        j = self.with_date(rows).join(self.genres.select("genres", "b_genres"), "genres")
        pred = (
            F.lit(self.mu) + F.col("b_movie") + F.col("b_user") + F.col("b_rate") + F.col("b_date") + F.col("b_genres")
        )
        return j.withColumn("pred", pred)

    def long_table(self) -> DataFrame:
        """The fitted model as (component, key, value) rows."""
        spark = self.fit_rows.sparkSession
        scalars = spark.createDataFrame(
            [("mu", None, float(self.mu)), ("k_rate", None, float(self.k_rate)), ("k_date", None, float(self.k_date))],
            "component string, key string, value double",
        )
        parts = [
            scalars,
            self.movies.select(F.lit("movie").alias("component"), F.col("movie_id").cast("string").alias("key"),
                               F.col("b_movie").alias("value")),
            self.users.select(F.lit("user").alias("component"), F.col("user_id").cast("string").alias("key"),
                              F.col("b_user").alias("value")),
            self.rate.select(F.lit("rate").alias("component"), F.col("movie_id").cast("string").alias("key"),
                             F.col("b_rate").alias("value")),
            self.date.select(F.lit("date").alias("component"), F.date_format("week", "yyyy-MM-dd").alias("key"),
                             F.col("b_date").alias("value")),
            self.genres.select(F.lit("genres").alias("component"), F.col("genres").alias("key"),
                               F.col("b_genres").alias("value")),
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def _k_table(k: int, like: DataFrame) -> DataFrame:
    return like.sparkSession.createDataFrame([(int(k),)], "k int")
