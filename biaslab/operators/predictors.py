"""Candidates for further terms of the model, each tried alone on top of the biases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biaslab.operators.effects import USER_LAMBDA


def predictors() -> dict[str, Column]:
    """The group of a rating under each predictor; null is no group. Times are in the session's zone."""
    day_count, user = F.col("day_count"), F.col("user_id").cast("string")
    return {
        "release_year": F.col("year"),
        "movie_age": F.year("ts") - F.col("year"),
        "weekday": F.dayofweek("ts"),
        "hour": F.hour("ts"),
        "day_count": day_count,
        "user_year": F.concat(user, F.lit(":"), F.year("ts").cast("string")),
        "user_genres": F.concat(user, F.lit(":"), "genres"),
    }


def screen_predictors(rows: DataFrame, lam: float = USER_LAMBDA) -> DataFrame:
    """predictor, n_groups, n_scored, rmse_base, rmse: what each grouping adds to the biases.

    `rows` has the train and test rows with is_train, residual (after the biases), day_count (the
    user's ratings of that day), user_id, ts, year and genres. A group's effect is its train residuals'
    sum over their number plus `lam`; test rows in no group, or in one without train rows, get 0.

    One aggregate holds count and sums of both sides for every group, from which the error follows,
    so no rating is joined to its groups' effects.
    """
    groups = F.array(*[F.struct(F.lit(name).alias("predictor"), group.cast("string").alias("group")) for name, group in predictors().items()])
    train, e = F.col("is_train"), F.col("residual")
    sums = rows.select("is_train", "residual", F.inline(groups)).groupBy("predictor", "group").agg(
        F.count_if(train).alias("n"), F.sum(F.when(train, e)).alias("s"),
        F.count_if(~train).alias("c"), F.sum(F.when(~train, e)).alias("e1"), F.sum(F.when(~train, e * e)).alias("e2"),
    )
    fitted = F.col("group").isNotNull() & (F.col("n") > 0)
    b = F.when(fitted, F.col("s") / (F.col("n") + F.lit(lam))).otherwise(0.0)
    sums = sums.select("predictor", fitted.alias("fitted"), "c", "e2", (F.col("e2") - 2 * b * F.col("e1") + F.col("c") * b * b).alias("sse"))
    return sums.groupBy("predictor").agg(
        F.count_if("fitted").alias("n_groups"), F.sum("c").alias("n_scored"),
        F.sqrt(F.try_divide(F.sum("e2"), F.sum("c"))).alias("rmse_base"), F.sqrt(F.try_divide(F.sum("sse"), F.sum("c"))).alias("rmse"),
    )
