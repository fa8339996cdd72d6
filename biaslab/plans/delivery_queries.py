"""Saved models over deliveries: scoring new ratings, and refitting once deliveries are merged."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biaslab.operators.saved_model import SavedModel, score_report
from biaslab.plans import ingest_queries as ingest
from biaslab.plans.analysis import Analysis, analysis_for, input_paths
from biaslab.sources import lines as L
from biaslab.sources import tables
from biaslab.workspace import Workspace, input_signature, written


def current_model(spark: SparkSession, data_dir: str) -> SavedModel:
    """The final model of the log and the catalog, saved as 'final' beside their other tables."""
    a = analysis_for(spark, data_dir)
    return SavedModel.saved_or_loaded(a.final_fit(), a.ws.path("models"), "final")


def score_new_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered ratings scored with the saved final model, which has never read them.

    The scored rows and a report of their coverage and error are written beside the model."""
    model = current_model(spark, data_dir)
    a = analysis_for(spark, data_dir)
    delivery = input_signature(spark, [tables.table_path(data_dir, "rating_lines")])

    def scored() -> DataFrame:
        rows = written(L.latest_lines(L.parse_rating_lines(tables.read_rating_lines(spark, data_dir))))
        rows = rows.join(a.movies().select("movie_id", "genres"), "movie_id", "left")
        settings = [F.lit(model.k_rate).cast("int").alias("k_rate"), F.lit(model.k_date).cast("int").alias("k_date")]
        return model.score(rows).select("user_id", "movie_id", "rating", "ts", "pred", "missing", *settings)

    out = a.ws.stage(f"new_ratings_{delivery}", scored)
    a.ws.stage(f"new_ratings_report_{delivery}", lambda: score_report(out))
    return out


class RefreshedAnalysis(Analysis):
    """The same analysis over the log and the catalog with all deliveries merged in."""

    def __init__(self, spark: SparkSession, data_dir: str):
        paths = [*input_paths(data_dir), *(tables.table_path(data_dir, t) for t in ("rating_lines", "movie_lines"))]
        super().__init__(spark, data_dir, Workspace.for_inputs(spark, paths, "refreshed-ratings"))

    @cached_property
    def clean(self) -> DataFrame:
        return ingest.merge_rating_lines(self.spark, self.data_dir).drop("origin")

    def movies(self) -> DataFrame:
        return ingest.merge_movie_lines(self.spark, self.data_dir).drop("updated")


def refresh_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current and the refreshed model on ratings that both have held out.

    The refreshed model is saved beside the current one. Both are compared on the rows that both
    can score. The same deliveries give the same tables again, without a new fit."""
    current, refreshed = analysis_for(spark, data_dir), RefreshedAnalysis(spark, data_dir)
    models = {
        "current": (current_model(spark, data_dir), current),
        "refreshed": (SavedModel.saved_or_loaded(refreshed.final_fit(), refreshed.ws.path("models"), "final"), refreshed),
    }

    def compared() -> DataFrame:
        keys = ["user_id", "movie_id"]
        unseen = refreshed.holdout().join(current.holdout().select(*keys), keys, "left_semi").select(*keys, "rating", "ts")
        both = unseen
        for name, (model, analysis) in models.items():
            rows = unseen.join(analysis.movies().select("movie_id", "genres"), "movie_id", "left")
            both = both.join(model.score(rows).select(*keys, F.col("pred").alias(name)), keys)
        scored = F.col("current").isNotNull() & F.col("refreshed").isNotNull()
        errors = {name: F.when(scored, F.col("rating") - F.col(name)) for name in models}
        one = both.agg(
            F.count(F.lit(1)).alias("n_rows"), F.count_if(scored).alias("n_scored"),
            *[F.sqrt(F.avg(e * e)).alias(name) for name, e in errors.items()],
        )
        lines = [
            F.struct(F.lit(name).alias("model"), "n_rows", "n_scored", F.lit(m.k_rate).cast("int").alias("k_rate"), F.lit(m.k_date).cast("int").alias("k_date"), F.col(name).alias("rmse"))
            for name, (m, _) in models.items()
        ]
        return one.select(F.inline(F.array(*lines)))

    return refreshed.ws.stage("model_comparison", compared)
