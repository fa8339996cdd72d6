"""The analysis stages over one pair of input tables, each written once and reused.

The clean log, the holdout split and the per-user split feed nearly every query.
They are written to the workspace as tables (the splits partitioned by their label,
so a query for train rows prunes the other partitions) and read back, which cuts the
lineage and keeps later plans short. They hold ratings only. Names, years and genres are
joined to the rows that are read, and Spark leaves this join out where a query doesn't use them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biaslab.operators import clean as CL
from biaslab.operators import effects as E
from biaslab.operators import splits as S
from biaslab.operators.model import AdditiveFit
from biaslab.workspace import Workspace, input_signature, input_size, written
from biaslab.session import configure
from biaslab.sources import tables

RATING_COLUMNS = ["user_id", "movie_id", "rating", "ts"]


def input_paths(data_dir: str) -> list[str]:
    return [tables.table_path(data_dir, "movie_ratings"), tables.table_path(data_dir, "movies")]


class Analysis:
    """Stages of the rating analysis over `data_dir`'s movie_ratings and movies."""

    def __init__(self, spark: SparkSession, data_dir: str, workspace: Workspace | None = None):
        configure(spark, input_size(spark, input_paths(data_dir)))
        self.spark = spark
        self.data_dir = data_dir
        self.ws = workspace or Workspace.for_inputs(spark, input_paths(data_dir), "ratings")

    # inputs
    def ratings(self) -> DataFrame:
        return tables.read_ratings(self.spark, self.data_dir)

    def movies(self) -> DataFrame:
        return tables.read_movies(self.spark, self.data_dir)

    def catalog(self) -> DataFrame:
        return CL.parse_movie_titles(self.movies())

    # written stages
    @cached_property
    def clean(self) -> DataFrame:
        return self.ws.stage("clean_ratings", lambda: CL.clean_ratings(self.ratings()))

    def enriched(self) -> DataFrame:
        return CL.enrich_ratings(self.clean, self.catalog())

    def described(self, rows: DataFrame) -> DataFrame:
        """`rows` with name, year and genres of their movies after `ts`."""
        # Grouped by its key, the catalog is known to add no rows, so an unused join can go.
        catalog = self.catalog().groupBy("movie_id").agg(*[F.first(c).alias(c) for c in ("name", "year", "genres")])
        labels = [c for c in rows.columns if c not in RATING_COLUMNS]
        return rows.join(catalog, "movie_id", "left").select(*RATING_COLUMNS, "name", "year", "genres", *labels)

    @cached_property
    def holdout_rows(self) -> DataFrame:
        return self.ws.stage("holdout_split", lambda: S.holdout_split(self.clean), ["split"])

    @cached_property
    def holdout_table(self) -> DataFrame:
        return self.described(self.holdout_rows)

    def dev(self) -> DataFrame:
        return self.described(self.holdout_rows.where(F.col("split") == "dev").select(*RATING_COLUMNS))

    def holdout(self) -> DataFrame:
        return self.described(self.holdout_rows.where(F.col("split") == "holdout").select(*RATING_COLUMNS))

    @cached_property
    def inner_rows(self) -> DataFrame:
        dev = self.holdout_rows.where(F.col("split") == "dev").select(*RATING_COLUMNS)
        return self.ws.stage("per_user_split", lambda: S.per_user_split(dev), ["side"])

    @cached_property
    def inner_table(self) -> DataFrame:
        return self.described(self.inner_rows)

    def train(self) -> DataFrame:
        return self.described(self.inner_rows.where(F.col("side") == "train").select(*RATING_COLUMNS))

    def test(self) -> DataFrame:
        return self.described(self.inner_rows.where(F.col("side") == "test").select(*RATING_COLUMNS))

    # fitted scalars and tables on the train rows
    @cached_property
    def mu(self) -> float:
        return E.mean_rating(self.train())

    def movie_effect(self, lam: float = 0.0) -> DataFrame:
        return written(E.movie_effect(self.train(), self.mu, lam))

    def user_effect(self, movie_lambda: float = 0.0, user_lambda: float = 0.0) -> DataFrame:
        return written(E.user_effect(self.train(), self.mu, self.movie_effect(movie_lambda), user_lambda))

    # the additive model: on train rows scored on test rows (fixed k), and refitted on dev
    @cached_property
    def inner_fit(self) -> AdditiveFit:
        return AdditiveFit(self.train(), self.test(), self.ws, "inner", k_rate=5, k_date=5, catalog=self.catalog())

    def final_fit(self, stop_after: str | None = None, ws: Workspace | None = None) -> AdditiveFit:
        return AdditiveFit(
            self.dev(), self.holdout(), ws or self.ws, "final", k_rate=None, k_date=None, stop_after=stop_after,
            catalog=self.catalog(),
        )


_ANALYSES: dict[tuple[str, str, str], Analysis] = {}


def analysis_for(spark: SparkSession, data_dir: str) -> Analysis:
    """The session's analysis of `data_dir` as it is now, reusing stages already written.

    Replaced input files have another signature, so they get an analysis of their own."""
    signature = input_signature(spark, input_paths(data_dir))
    key = (spark.sparkContext.applicationId, data_dir.rstrip("/"), signature)
    a = _ANALYSES.get(key)
    if a is None:
        a = Analysis(spark, data_dir)
        _ANALYSES[key] = a
    return a
