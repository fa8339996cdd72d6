"""The fitted additive model as a named folder of tables that later sessions load and score with.

A saved model holds everything that a prediction needs: effects by movie, user and genre string,
and the weekly points of the date curve, which is evaluated at the weeks of the rows to score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biaslab.functions import columns as C
from biaslab.operators import curves as CV
from biaslab.operators.model import AdditiveFit
from biaslab.workspace import Workspace, written

# Terms that a row can lack, in the order in which they are reported.
TERMS = ["movie", "user", "rate", "genres"]


class SavedModel:
    """A model that `save` has written under `name` in `folder`. A name is never overwritten."""

    def __init__(self, spark: SparkSession, folder: str, name: str):
        self.tables = Workspace(spark, f"{folder}/{name}")
        if not self.tables.exists("settings"):
            raise LookupError(f"no complete model is saved at {self.tables.root}")
        settings = self.tables.read("settings").first()
        self.mu, self.k_rate, self.k_date = settings["mu"], settings["k_rate"], settings["k_date"]

    @classmethod
    def load(cls, spark: SparkSession, folder: str, name: str) -> "SavedModel":
        return cls(spark, folder, name)

    @classmethod
    def save(cls, fit: AdditiveFit, folder: str, name: str) -> "SavedModel":
        """Writes the whole model, the settings last: a model without them is not complete."""
        spark = fit.fit_rows.sparkSession
        tables = Workspace(spark, f"{folder}/{name}")
        if tables.exists("settings"):
            raise FileExistsError(f"a model is saved at {tables.root} already")
        fit.fit()
        rates = fit.rate.select("movie_id", "b_rate")
        tables.write(fit.movies.select("movie_id", "b_movie").join(rates, "movie_id", "left"), "movies")
        tables.write(fit.users.select("user_id", "b_user"), "users")
        tables.write(fit.genres.select("genres", "b_genres"), "genres")
        tables.write(fit.date_xy().select("x", "y"), "date_points")
        settings = [(fit.mu, fit.k_rate, fit.k_date)]
        tables.write(spark.createDataFrame(settings, "mu double, k_rate int, k_date int"), "settings")
        return cls(spark, folder, name)

    @classmethod
    def saved_or_loaded(cls, fit: AdditiveFit, folder: str, name: str) -> "SavedModel":
        """The model of that name; it is fitted and saved first where there is none."""
        try:
            return cls.load(fit.fit_rows.sparkSession, folder, name)
        except LookupError:
            return cls.save(fit, folder, name)

    def score(self, rows: DataFrame) -> DataFrame:
        """`rows` (user_id, movie_id, ts, genres and any others) with `pred` and `missing`.

        missing is the first of TERMS that the model lacks for the row; pred is then null. A row's
        prediction doesn't depend on the other rows."""
        week = C.week_start_seconds("ts").cast("double")
        points = self.tables.read("date_points")
        # Written, since the curve reads them several times and `rows` may be costly.
        weeks = written(rows.select(week.alias("x0")).where("x0 is not null").distinct())
        dates = written(CV.knn_at(points, weeks, self.k_date))
        scored = rows.withColumn("x0", week)
        effects = {"movie_id": "movies", "user_id": "users", "genres": "genres"}
        for key, table in effects.items():
            scored = scored.join(self.tables.read(table), key, "left")
        scored = scored.join(dates.withColumnRenamed("fitted", "b_date"), "x0", "left")
        pred = F.lit(self.mu) + sum((F.col(f"b_{t}") for t in [*TERMS, "date"]), F.lit(0.0))
        missing = F.coalesce(*[F.when(F.col(f"b_{t}").isNull(), t) for t in TERMS])
        return scored.select(*rows.columns, pred.alias("pred"), missing.alias("missing"))


def score_report(scored: DataFrame) -> DataFrame:
    """One row: how many rows have a prediction, their share, their error, and what the others lack."""
    error = F.col("rating") - F.col("pred")
    lacking = [F.count_if(F.col("missing") == t).alias(f"no_{t}") for t in TERMS]
    return scored.agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("pred").alias("n_scored"),
        F.try_divide(F.count("pred"), F.count(F.lit(1))).alias("coverage"), F.sqrt(F.avg(error * error)).alias("rmse"), *lacking,
    )
