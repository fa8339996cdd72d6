"""Parsers for delivered '::' text lines: typed rows plus a quarantine reason.

Every check is a built-in string expression, so parsing runs inside generated code.
A line is valid when its reason is null; otherwise its typed columns are null and the
reason names the first check it failed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from biaslab.functions import columns as C

# Quarantine reasons of rating lines, in the order they are checked.
RATING_REASONS = ["blank", "field_count", "bad_id", "bad_rating", "bad_time"]
# Quarantine reasons of catalog lines, in the order they are checked.
MOVIE_REASONS = ["blank", "comment", "field_count", "bad_id"]

_DIGITS = r"^[0-9]+$"
_RATING_TEXT = r"^[0-9]+(\.[0-9])?$"
_SPACE = r"^[ \t\r\n]+|[ \t\r\n]+$"


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """source_file, line_no, line of delivered text files: one file, or a folder with distinct names.

    Large files are read in blocks by many tasks. A line's number is its place in its block after
    the lines of all earlier blocks, so only one row per block is ever ordered. Only a line feed
    ends a line.
    """
    raw = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_name").alias("source_file"), F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"), F.col("value").alias("line"),
    )
    blocks = raw.groupBy("source_file", "_block").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("source_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    number = F.col("_before") + F.col("_id") - F.col("_first") + 1
    return raw.join(blocks, ["source_file", "_block"]).select("source_file", number.alias("line_no"), "line")


def clean_line(line: Column) -> Column:
    """Drop one leading byte-order mark and surrounding spaces, tabs and line ends."""
    return F.regexp_replace(F.regexp_replace(line, "^﻿", ""), _SPACE, "")


def trim_ws(c: Column) -> Column:
    return F.regexp_replace(c, _SPACE, "")


def _positive_id(text: Column) -> Column:
    """The id of an all-digit text with value 1 or more, else null."""
    v = F.when(text.rlike(_DIGITS), text.try_cast("decimal(38,0)"))
    return F.when((v >= 1) & (v <= F.lit(9223372036854775807)), v.cast("long"))


def one_per_line(lines: DataFrame) -> DataFrame:
    """One row per (source_file, line_no): re-sent copies of a line collapse."""
    return lines.dropDuplicates(["source_file", "line_no"])


def parse_rating_lines(lines: DataFrame, dedupe: bool = True, keep_line: bool = False) -> DataFrame:
    """source_file, line_no, user_id, movie_id, rating, ts, reason (and line if keep_line).

    dedupe=False parses lines as they come (a stream removes repeats with its own state).
    """
    d = (one_per_line(lines) if dedupe else lines).withColumn("_c", clean_line(F.col("line")))
    d = d.withColumn("_f", F.split(F.col("_c"), "::", -1))
    f = [trim_ws(F.get(F.col("_f"), i)) for i in range(4)]
    raw = [F.col("line")] if keep_line else []
    d = d.select(
        "source_file", "line_no", *raw, "_c", F.size("_f").alias("_nf"),
        _positive_id(f[0]).alias("_u"), _positive_id(f[1]).alias("_m"),
        F.when(f[2].rlike(_RATING_TEXT), f[2].try_cast("double")).alias("_r"),
        F.when(f[3].rlike(_DIGITS), f[3].try_cast("decimal(38,0)")).alias("_t"),
    )
    reason = (
        F.when(F.col("_c") == "", "blank")
        .when(F.col("_nf") != 4, "field_count")
        .when(F.col("_u").isNull() | F.col("_m").isNull(), "bad_id")
        .when(~C.is_valid_rating("_r"), "bad_rating")
        .when(~C.is_valid_epoch("_t"), "bad_time")
    )
    d = d.withColumn("reason", reason)
    ok = F.col("reason").isNull()
    return d.select(
        "source_file", "line_no",
        F.when(ok, F.col("_u")).alias("user_id"),
        F.when(ok, F.col("_m")).alias("movie_id"),
        F.when(ok, F.col("_r")).alias("rating"),
        F.when(ok, F.timestamp_seconds(F.col("_t").cast("long"))).alias("ts"),
        "reason",
        *raw,
    )


def parse_movie_lines(lines: DataFrame) -> DataFrame:
    """source_file, line_no, movie_id, title, name, year, genres, reason."""
    d = one_per_line(lines).withColumn("_c", clean_line(F.col("line")))
    d = d.withColumn("_f", F.split(F.col("_c"), "::", -1))
    d = d.select(
        "source_file", "line_no", "_c", F.size("_f").alias("_nf"),
        _positive_id(trim_ws(F.get(F.col("_f"), 0))).alias("_id"),
        F.get(F.col("_f"), 1).alias("_title"), F.get(F.col("_f"), 2).alias("_genres"),
    )
    reason = (
        F.when(F.col("_c") == "", "blank")
        .when(F.col("_c").startswith("#"), "comment")
        .when(F.col("_nf") != 3, "field_count")
        .when(F.col("_id").isNull(), "bad_id")
    )
    d = d.withColumn("reason", reason)
    ok = F.col("reason").isNull()
    title = F.when(ok, F.col("_title"))
    return d.select(
        "source_file", "line_no",
        F.when(ok, F.col("_id")).alias("movie_id"),
        title.alias("title"),
        C.title_name(title).alias("name"),
        C.title_year(title).alias("year"),
        F.when(ok & (F.col("_genres") != ""), F.col("_genres")).alias("genres"),
        "reason",
    )


def latest_lines(parsed_lines: DataFrame) -> DataFrame:
    """The valid delivered ratings, one per user and movie: the greatest ts wins, then the last line."""
    latest = parsed_lines.where(F.col("reason").isNull()).groupBy("user_id", "movie_id").agg(
        F.max(F.struct("ts", "source_file", "line_no", "rating")).alias("w")
    )
    return latest.select("user_id", "movie_id", "w.rating", "w.ts")


def merge_rating_lines(clean: DataFrame, parsed_lines: DataFrame) -> DataFrame:
    """Upsert valid delivered ratings into the clean log, latest per (user_id, movie_id).

    The greatest ts wins; on a tie a delivered line beats the log, and among lines the
    greatest (source_file, line_no). origin is the winning line's source_file, else what the
    log says, 'log' where it has no such column.
    Repeating the merge changes nothing. All rows of a user are dealt to one task, as in the clean log:
    later sums by user are then combined before they are shuffled.
    """
    origin = F.col("origin") if "origin" in clean.columns else F.lit("log")
    log = clean.select(
        "user_id", "movie_id", "rating", "ts",
        F.lit(0).alias("_src"), F.lit(None).cast("string").alias("source_file"), F.lit(None).cast("long").alias("line_no"),
        origin.alias("origin"),
    )
    lines = parsed_lines.where(F.col("reason").isNull()).select(
        "user_id", "movie_id", "rating", "ts", F.lit(1).alias("_src"), "source_file", "line_no", F.col("source_file").alias("origin")
    )
    w = log.unionByName(lines).repartition("user_id").groupBy("user_id", "movie_id").agg(
        F.max(F.struct("ts", "_src", "source_file", "line_no", "rating", "origin")).alias("w")
    )
    return w.select(
        "user_id", "movie_id", F.col("w.rating").alias("rating"), F.col("w.ts").alias("ts"),
        F.col("w.origin").alias("origin"),
    )


def merge_movie_lines(movies: DataFrame, parsed_lines: DataFrame) -> DataFrame:
    """Upsert valid catalog lines into the catalog: the greatest (source_file, line_no) wins."""
    lines = parsed_lines.where(F.col("reason").isNull())
    latest = lines.groupBy("movie_id").agg(
        F.max(F.struct("source_file", "line_no", "title", "genres")).alias("w")
    ).select(
        "movie_id", F.col("w.title").alias("_t"), F.coalesce(F.col("w.genres"), F.lit("")).alias("_g")
    )
    j = movies.select("movie_id", "title", "genres").join(latest, "movie_id", "full_outer")
    upd = F.col("_t").isNotNull() | F.col("_g").isNotNull()
    return j.select(
        "movie_id",
        F.when(upd, F.col("_t")).otherwise(F.col("title")).alias("title"),
        F.when(upd, F.col("_g")).otherwise(F.col("genres")).alias("genres"),
        upd.alias("updated"),
    )
