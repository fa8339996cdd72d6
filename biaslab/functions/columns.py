"""Scalar column expressions.

All of these compile to built-in Spark expressions, so they stay inside whole-stage
code generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The star scale of a valid rating: half stars from 0.5 to 5.0.
VALID_RATINGS = [0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]

# Valid epoch seconds lie in [1, 4102444800); 4102444800 is 2100-01-01 00:00:00 UTC.
# Zero and millisecond values fall outside.
MIN_EPOCH_S = 1
END_EPOCH_S = 4102444800

# Weeks start on Sunday 00:00 UTC. The first Sunday after the epoch is 259200 s in;
# a week is 604800 s; half a week (Wednesday 12:00) is 302400 s past a Sunday.
FIRST_SUNDAY_S = 259200
WEEK_S = 604800
HALF_WEEK_S = 302400

# A title ending in one space and a four-digit year in parentheses, e.g. 'Name (1994)'.
TITLE_YEAR_PATTERN = r"(?s)^(.*) \(([0-9]{4})\)\z"

# The trailing-article marker removed for display, first occurrence only.
ARTICLE_MARKER_PATTERN = r"(?s)^(.*?), The"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_rating(c: Column | str) -> Column:
    """True for a rating on the half-star scale; false for null or off-scale values."""
    return F.coalesce(col(c).isin(VALID_RATINGS), F.lit(False))


def is_valid_epoch(c: Column | str) -> Column:
    """True for epoch seconds in the valid range; false for null, zero or milliseconds."""
    x = col(c)
    return F.coalesce((x >= MIN_EPOCH_S) & (x < END_EPOCH_S), F.lit(False))


def epoch_to_ts(c: Column | str) -> Column:
    return F.timestamp_seconds(col(c))


def week_start_seconds(ts: Column | str) -> Column:
    """Epoch seconds of the Sunday 00:00 UTC nearest to `ts`; Wednesday noon rounds up."""
    s = F.unix_seconds(col(ts))
    k = F.floor((s - F.lit(FIRST_SUNDAY_S) + F.lit(HALF_WEEK_S)) / F.lit(WEEK_S))
    return k * F.lit(WEEK_S) + F.lit(FIRST_SUNDAY_S)


def round_to_week(ts: Column | str) -> Column:
    """The Sunday 00:00 UTC nearest to `ts` as a timestamp."""
    return F.timestamp_seconds(week_start_seconds(ts))


def title_name(title: Column | str) -> Column:
    """The title without its final ' (YYYY)'; the whole title when it has none."""
    t = col(title)
    return F.when(t.rlike(TITLE_YEAR_PATTERN), F.regexp_extract(t, TITLE_YEAR_PATTERN, 1)).otherwise(t)


def title_year(title: Column | str) -> Column:
    """The year of a final ' (YYYY)' in the title, else null."""
    t = col(title)
    return F.when(t.rlike(TITLE_YEAR_PATTERN), F.regexp_extract(t, TITLE_YEAR_PATTERN, 2).cast("int"))


def display_title(name: Column | str) -> Column:
    """`name` with its first ', The' removed; later occurrences stay."""
    return F.regexp_replace(col(name), ARTICLE_MARKER_PATTERN, "$1")


def split_genres(genres: Column | str) -> Column:
    """Pieces of a pipe-separated genre list, empty pieces kept."""
    return F.split(col(genres), "[|]", -1)


def genre_count(genres: Column | str) -> Column:
    """Number of '|' characters plus one."""
    return F.size(split_genres(genres))


def seeded_md5(seed: str, *keys: Column | str) -> Column:
    """Lowercase hex md5 of 'seed:key1:key2...', keys written in decimal."""
    parts = [F.lit(seed)] + [col(k).cast("string") for k in keys]
    return F.md5(F.concat_ws(":", *parts))


def ceil_div(n: Column, d: int) -> Column:
    """ceil(n / d) for non-negative integer n, in integer arithmetic."""
    return F.floor((n + F.lit(d - 1)) / F.lit(d)).cast("long")
