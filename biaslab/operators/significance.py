"""Whether each term of a prediction lowers the test error, or only seems to by chance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biaslab.workspace import written


def term_significance(rows: DataFrame, mu: float, terms: Sequence[str]) -> DataFrame:
    """term, n_rows, n_users, gain, se, z for each of `terms`, added to `mu` in this order.

    `rows` has user_id, rating and a column b_<term>, null where a row lacks the term; a term counts
    rows that have it and all before it. gain is the mean drop of the squared error. Ratings of one
    user are not independent, so the standard error is made from the users' sums."""
    before, sums = F.lit(mu), []
    for term in terms:
        after = before + F.col(f"b_{term}")
        drop = (F.col("rating") - before) ** 2 - (F.col("rating") - after) ** 2
        sums.append(F.struct(F.lit(term).alias("term"), F.count(drop).alias("c"), F.sum(drop).alias("s")))
        before = after
    users = rows.groupBy("user_id").agg(F.array(*sums).alias("sums")).select(F.inline("sums")).where("c > 0")
    users = written(users)
    # One row for each term.
    all_terms = rows.sparkSession.createDataFrame([(i, t) for i, t in enumerate(terms)], "at int, term string")
    gains = users.groupBy("term").agg(F.sum("c").alias("n_rows"), F.count(F.lit(1)).alias("n_users"), (F.sum("s") / F.sum("c")).alias("gain"))
    spread = users.join(F.broadcast(gains), "term").groupBy("term").agg(F.sum((F.col("s") - F.col("gain") * F.col("c")) ** 2).alias("spread"))
    found = all_terms.join(gains, "term", "left").join(spread, "term", "left").fillna(0, ["n_rows", "n_users"])
    n = F.col("n_users")
    found = found.withColumn("se", F.when(n > 1, F.sqrt(n / (n - 1) * F.col("spread")) / F.col("n_rows")))
    return found.orderBy("at").select("term", "n_rows", "n_users", "gain", "se", F.when(F.col("se") > 0, F.col("gain") / F.col("se")).alias("z"))
