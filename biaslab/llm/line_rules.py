"""Quality rules for texts: word and line statistics, and lines that a host repeats everywhere.

A line that many different documents of one host share (a menu, a notice, a slogan) says nothing
about the document. Normalised lines are hashed and counted once for each different document of
their host; lines above the limits are removed, and a document that loses most of its words is
rejected. Everything is made of Spark's own expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from biaslab.llm.tables import neutral, read, saved

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Words in a run, a power of two.
RUN = 8
MIN_WORDS = 20
#: A line goes if it is in more different documents of its host than this many ...
LINE_DOCUMENTS = 10
#: ... and in more than this share of them.
LINE_SHARE = 0.02
#: A document is depleted if less than this share of its words is left.
LEFT_SHARE = 0.5


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")


def _lines(text: Column) -> Column:
    """The lines that hold a word."""
    return F.filter(F.split(text, "\n"), lambda line: _without(line, SPACE) != "")


def _line_name(line: Column) -> Column:
    """A hash of the line in lower case, all numbers alike and its white space evened out."""
    return F.xxhash64(F.trim(F.regexp_replace(F.regexp_replace(F.lower(line), "[0-9]+", "0"), r"[\x20\x09-\x0D]+", " ")))


def _paired(names: str, offset: int) -> Column:
    """Hashes of runs twice as long, from those of the runs at each word and at `offset` behind it."""
    count = F.greatest(F.size(names) - offset, F.lit(0))
    return F.zip_with(F.slice(names, 1, count), F.slice(names, offset + 1, count), lambda a, b: F.xxhash64(a, b))


def _repeated_run_words(rows: DataFrame, words: str, out: str) -> DataFrame:
    """Adds the number of words inside runs of RUN words that occur twice or more in the text.

    Runs are compared by 64-bit hashes. Only texts with a repeated run sort theirs. Each step is a
    column that the next one names more than once: Spark would copy a column that is named once
    into the lambda, and compute the whole array again for every element."""
    rows = rows.withColumn("_runs", F.transform(words, lambda w: F.xxhash64(w)))
    for step in range(RUN.bit_length() - 1):
        rows = rows.withColumn("_runs", _paired("_runs", 1 << step))
    repeats = F.size(F.array_distinct("_runs")) < F.size("_runs")
    placed = F.sort_array(F.transform("_runs", lambda name, i: F.struct(name.alias("name"), i.alias("at"))))
    rows = rows.withColumn("_runs", F.when(repeats, placed))

    def repeated(run: Column, i: Column) -> Column:
        beside = [F.get("_runs", i + step)["name"] == run["name"] for step in (-1, 1)]
        return F.coalesce(beside[0], F.lit(False)) | F.coalesce(beside[1], F.lit(False))

    starts = F.sort_array(F.transform(F.filter("_runs", repeated), lambda run: run["at"]))
    covered = F.aggregate(
        starts, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda seen, at: F.struct((seen["n"] + at + RUN - F.greatest(seen["end"], at)).alias("n"), (at + RUN).alias("end")),
        lambda seen: seen["n"],
    )
    # Spark moves no filter below a column that is not deterministic. A filter on the results would
    # otherwise hold a copy of every step for each time that a later step names it.
    anywhere = F.spark_partition_id() >= 0
    return rows.withColumn(out, F.when(anywhere, F.coalesce(covered, F.lit(0)).cast("long"))).drop("_runs")


def text_statistics(docs: DataFrame, column: str = "text") -> DataFrame:
    """`docs` with n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of each text.

    Null counts as an empty text, with 0 in every column. `docs` may have none of these columns."""
    text = F.coalesce(column, F.lit(""))
    rows = docs.withColumn("_words", _words(text)).withColumn("_lines", _lines(text))
    rows = rows.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(_without(text, SPACE)).cast("long"),
        "n_symbols": (F.length(text) - F.length(_without(text, SYMBOLS))).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
    }).drop("_lines")
    return _repeated_run_words(rows, "_words", "n_repeat_words").drop("_words")


def document_lines(docs: DataFrame) -> DataFrame:
    """(host, name, at, line, words) for every line with a word of each different text of a host.

    `docs` has host and text; `name` is a hash of the text, so that copies count as one document."""
    line = F.posexplode(_lines(F.col("text"))).alias("at", "line")
    rows = docs.select("host", F.xxhash64("text").alias("name"), line)
    return saved(rows.select("host", "name", "at", _line_name(F.col("line")).alias("line"), F.size(_words(F.col("line"))).alias("words")).distinct())


def frequent_lines(lines: DataFrame, least: int = LINE_DOCUMENTS, share: float = LINE_SHARE) -> DataFrame:
    """(host, line, documents) for lines in more than `least` different documents of a host and in
    more than `share` of them. `lines` comes from document_lines()."""
    # Distinct rows first: one line of a hot host is then counted by many tasks.
    counts = lines.select("host", "name", "line").distinct().groupBy("host", "line").agg(F.count("*").alias("documents"))
    hosts = lines.select(F.col("host").alias("of"), "name").distinct().groupBy("of").agg(F.count("*").alias("all"))
    found = counts.where(F.col("documents") > least).join(hosts, F.col("host").eqNullSafe(F.col("of")))
    return saved(found.where(F.col("documents") > F.col("all") * share).select("host", "line", "documents"))


def judged(docs: DataFrame, host: str = "source", column: str = "text", least: int = LINE_DOCUMENTS, share: float = LINE_SHARE, rest: bool = True) -> DataFrame:
    """`docs` with a struct `quality` of its statistics, the verdicts `base_failed` and `kept`, and
    `rest`, the text without its host's frequent lines. Without `rest` no text has to move.

    base_failed: under 20 words, or over 30% of them in repeated runs. kept: not so, and the
    removal of frequent lines leaves half of the words. Null and empty texts fail.
    A null host is a host of its own. Repeated rows get equal verdicts and count as one document.
    A column named `quality` in `docs` is replaced.
    """
    rows, names = neutral(docs.drop("quality"))
    at = {name: f"c{i}" for i, name in enumerate(names)}
    text = F.coalesce(at[column], F.lit(""))
    lines = document_lines(rows.select(F.col(at[host]).alias("host"), text.alias("text")))
    common = frequent_lines(lines, least, share).select(F.col("host").alias("of"), F.col("line").alias("common"))
    # Documents with frequent lines: which ones, and how many words go with them.
    lost = lines.join(common, (F.col("line") == F.col("common")) & F.col("host").eqNullSafe(F.col("of")))
    lost = lost.groupBy(F.col("host").alias("of"), F.col("name").alias("key")).agg(F.sum("words").alias("lost"), F.collect_set("line").alias("lines"))
    rows = text_statistics(rows, at[column]).withColumn("name", F.xxhash64(text))
    rows = rows.join(lost, (F.col("name") == F.col("key")) & F.col(at[host]).eqNullSafe(F.col("of")), "left")
    left = F.col("n_words") - F.coalesce("lost", F.lit(0))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    fields = [*STATISTICS, failed.alias("base_failed"), (~failed & (left >= LEFT_SHARE * F.col("n_words"))).alias("kept")]
    if rest:
        stay = F.filter(F.split(text, "\n"), lambda line: ~F.array_contains("lines", _line_name(line)))
        fields.append(F.when(F.col("lines").isNull(), text).otherwise(F.array_join(stay, "\n")).alias("rest"))
    return rows.withColumn("quality", F.struct(*fields)).select(*[F.col(c).alias(name) for name, c in at.items()], "quality")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The statistics and the verdict of every document."""
    out = judged(read(spark, data_dir, "documents").select("doc_id", "text", "source"), rest=False)
    return out.select("doc_id", "quality.*")
