"""Queries over delivered text lines: parsing, quarantine, merges, orphans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biaslab.plans import base_sql as B
from biaslab.plans.analysis import analysis_for, input_paths
from biaslab.workspace import Workspace, add_new_rows, input_signature, update_table
from biaslab.sources import lines as L
from biaslab.sources import tables


def load_lines(spark: SparkSession, folder: str, parsed: DataFrame) -> DataFrame:
    """Adds parsed lines to the table in `folder`, each line once, and returns all of them.

    Typed rows and quarantined ones are parsed and written in one pass, to folders of their own."""
    rows = parsed.withColumn("quarantined", F.col("reason").isNotNull())
    return add_new_rows(spark, folder, rows, ["source_file", "line_no"], ["quarantined"]).select(*parsed.columns)


def import_text_files(spark: SparkSession, ratings: str, movies: str, folder: str) -> DataFrame:
    """One typed table from folders (or files) of '::' rating and catalog lines.

    Every valid rating line gets the valid catalog line of its movie; without one, name, year and
    genres are null. Typed and quarantined lines are kept in `folder` as tables; importing the
    same files again adds nothing."""
    rated = load_lines(spark, f"{folder}/ratings", L.parse_rating_lines(L.read_text_lines(spark, ratings), keep_line=True))
    listed = load_lines(spark, f"{folder}/movies", L.parse_movie_lines(L.read_text_lines(spark, movies)))
    listed = listed.where("reason is null").select("movie_id", "name", "year", "genres")
    rated = rated.where("reason is null").select("user_id", "movie_id", "rating", "ts")
    return rated.join(listed, "movie_id", "left").select(*rated.columns, "name", "year", "genres")


def load_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed ratings of every line delivered so far, with the quarantine reason of bad lines."""
    folder = Workspace.for_table(spark, tables.table_path(data_dir, "rating_lines"), "ratings-loaded").root
    return load_lines(spark, folder, L.parse_rating_lines(tables.read_rating_lines(spark, data_dir)))


_RATING_LINES_CTE = r"""
RL0 AS (SELECT source_file, line_no, any_value(line) AS line FROM rating_lines GROUP BY source_file, line_no),
RL1 AS (SELECT source_file, line_no,
               regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS c
        FROM RL0),
RL2 AS (SELECT *, string_split(c, '::') AS f FROM RL1),
RL3 AS (SELECT source_file, line_no, c, len(f) AS nf,
               regexp_replace(f[1], '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS f1,
               regexp_replace(f[2], '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS f2,
               regexp_replace(f[3], '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS f3,
               regexp_replace(f[4], '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS f4 FROM RL2),
RL4 AS (SELECT *,
          CASE WHEN regexp_full_match(f1, '[0-9]+') AND TRY_CAST(f1 AS HUGEINT) BETWEEN 1 AND 9223372036854775807
               THEN CAST(f1 AS BIGINT) END AS u,
          CASE WHEN regexp_full_match(f2, '[0-9]+') AND TRY_CAST(f2 AS HUGEINT) BETWEEN 1 AND 9223372036854775807
               THEN CAST(f2 AS BIGINT) END AS m,
          CASE WHEN regexp_full_match(f3, '[0-9]+(\.[0-9])?') THEN TRY_CAST(f3 AS DOUBLE) END AS r,
          CASE WHEN regexp_full_match(f4, '[0-9]+') THEN TRY_CAST(f4 AS HUGEINT) END AS t
        FROM RL3),
RL AS (SELECT source_file, line_no, u, m, r, t,
          CASE WHEN c = '' THEN 'blank' WHEN nf <> 4 THEN 'field_count'
               WHEN u IS NULL OR m IS NULL THEN 'bad_id'
               WHEN r IS NULL OR r NOT IN (0.5,1.0,1.5,2.0,2.5,3.0,3.5,4.0,4.5,5.0) THEN 'bad_rating'
               WHEN t IS NULL OR NOT (t >= 1 AND t < 4102444800) THEN 'bad_time' END AS reason
        FROM RL4)"""

LOAD_RATING_LINES_SQL = "WITH " + _RATING_LINES_CTE.strip() + """
SELECT source_file, line_no,
       CASE WHEN reason IS NULL THEN u END AS user_id, CASE WHEN reason IS NULL THEN m END AS movie_id,
       CASE WHEN reason IS NULL THEN r END AS rating,
       CASE WHEN reason IS NULL THEN make_timestamp(CAST(t AS BIGINT) * 1000000) END AS ts, reason
FROM RL"""


def load_movie_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed catalog rows of every line delivered so far, with the quarantine reason of bad lines."""
    folder = Workspace.for_table(spark, tables.table_path(data_dir, "movie_lines"), "movies-loaded").root
    return load_lines(spark, folder, L.parse_movie_lines(tables.read_movie_lines(spark, data_dir)))


_MOVIE_LINES_CTE = r"""
ML0 AS (SELECT source_file, line_no, any_value(line) AS line FROM movie_lines GROUP BY source_file, line_no),
ML1 AS (SELECT source_file, line_no,
               regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS c
        FROM ML0),
ML2 AS (SELECT *, string_split(c, '::') AS f FROM ML1),
ML3 AS (SELECT source_file, line_no, c, len(f) AS nf,
               regexp_replace(f[1], '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS f1, f[2] AS title0, f[3] AS genres0,
        FROM ML2),
ML4 AS (SELECT *,
          CASE WHEN regexp_full_match(f1, '[0-9]+') AND TRY_CAST(f1 AS HUGEINT) BETWEEN 1 AND 9223372036854775807
               THEN CAST(f1 AS BIGINT) END AS mid FROM ML3),
ML AS (SELECT source_file, line_no, mid, title0, genres0,
          CASE WHEN c = '' THEN 'blank' WHEN starts_with(c, '#') THEN 'comment'
               WHEN nf <> 3 THEN 'field_count' WHEN mid IS NULL THEN 'bad_id' END AS reason FROM ML4)"""

LOAD_MOVIE_LINES_SQL = "WITH " + _MOVIE_LINES_CTE.strip() + r"""
SELECT source_file, line_no, CASE WHEN reason IS NULL THEN mid END AS movie_id,
       CASE WHEN reason IS NULL THEN title0 END AS title,
       CASE WHEN reason IS NULL THEN
            CASE WHEN regexp_matches(title0, '(?s)^(.*) \(([0-9]{4})\)\z')
                 THEN regexp_extract(title0, '(?s)^(.*) \(([0-9]{4})\)\z', 1) ELSE title0 END END AS name,
       CASE WHEN reason IS NULL AND regexp_matches(title0, '(?s)^(.*) \(([0-9]{4})\)\z')
            THEN CAST(regexp_extract(title0, '(?s)^(.*) \(([0-9]{4})\)\z', 2) AS INTEGER) END AS year,
       CASE WHEN reason IS NULL AND genres0 <> '' THEN genres0 END AS genres, reason
FROM ML"""


def merge_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean log with the valid delivered ratings upserted, latest per user and movie."""
    a = analysis_for(spark, data_dir)
    parsed = L.parse_rating_lines(tables.read_rating_lines(spark, data_dir))
    lines = tables.table_path(data_dir, "rating_lines")
    folder = Workspace.for_table(spark, lines, "log", input_paths(data_dir)).root
    return update_table(spark, folder, input_signature(spark, [lines]), lambda: a.clean, lambda log: L.merge_rating_lines(log, parsed))


MERGE_RATING_LINES_SQL = B.CLEAN + "," + _RATING_LINES_CTE.strip() + """,
UN AS (SELECT user_id, movie_id, rating, ts, 0 AS src, NULL AS source_file, NULL AS line_no FROM R
       UNION ALL
       SELECT u, m, r, make_timestamp(CAST(t AS BIGINT) * 1000000), 1, source_file, line_no FROM RL WHERE reason IS NULL)
SELECT user_id, movie_id, rating, ts, CASE WHEN src = 0 THEN 'log' ELSE source_file END AS origin
FROM UN QUALIFY row_number() OVER (PARTITION BY user_id, movie_id
                                   ORDER BY ts DESC, src DESC, source_file DESC, line_no DESC) = 1"""


def merge_movie_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog with valid delivered catalog lines upserted by movie_id."""
    parsed = L.parse_movie_lines(tables.read_movie_lines(spark, data_dir))
    lines = tables.table_path(data_dir, "movie_lines")
    folder = Workspace.for_table(spark, lines, "catalog", [tables.table_path(data_dir, "movies")]).root
    movies = lambda: tables.read_movies(spark, data_dir)
    return update_table(spark, folder, input_signature(spark, [lines]), movies, lambda now: L.merge_movie_lines(now, parsed))


MERGE_MOVIE_LINES_SQL = "WITH " + _MOVIE_LINES_CTE.strip() + """,
LT AS (SELECT mid AS movie_id, title0, coalesce(CASE WHEN genres0 <> '' THEN genres0 END, '') AS g FROM ML
       WHERE reason IS NULL
       QUALIFY row_number() OVER (PARTITION BY mid ORDER BY source_file DESC, line_no DESC) = 1)
SELECT coalesce(movies.movie_id, LT.movie_id) AS movie_id,
       CASE WHEN LT.movie_id IS NOT NULL THEN LT.title0 ELSE movies.title END AS title,
       CASE WHEN LT.movie_id IS NOT NULL THEN LT.g ELSE movies.genres END AS genres,
       LT.movie_id IS NOT NULL AS updated
FROM movies FULL OUTER JOIN LT ON movies.movie_id = LT.movie_id"""


def orphan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies the clean log names but the catalog lacks: their count and whether a delivery has them."""
    a = analysis_for(spark, data_dir)
    known = a.movies().select("movie_id")
    delivered = (
        L.parse_movie_lines(tables.read_movie_lines(spark, data_dir))
        .where(F.col("reason").isNull()).select("movie_id").distinct().withColumn("delivered", F.lit(True))
    )
    orphans = a.clean.join(known, "movie_id", "left_anti").groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))
    return orphans.join(delivered, "movie_id", "left").select(
        "movie_id", F.col("n").cast("long"), F.coalesce(F.col("delivered"), F.lit(False)).alias("delivered")
    )


ORPHAN_RATINGS_SQL = B.CLEAN + "," + _MOVIE_LINES_CTE.strip() + """
SELECT movie_id, count(*) AS n, movie_id IN (SELECT mid FROM ML WHERE reason IS NULL) AS delivered
FROM R WHERE movie_id NOT IN (SELECT movie_id FROM movies) GROUP BY movie_id"""
