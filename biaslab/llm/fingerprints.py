"""Fingerprints that tell how far two versions of a text are apart, by invertible Bloom lookup tables.

A text's paragraphs are cut at sentence ends and into runs of at most eight words, and each run has a
digest. Short texts are cut into short pieces of words as well, so that a small change leaves most
of them alike. A run that comes again has another digest each time, so repeats count. A table adds every
digest to one cell in each of three subtables: a count, and the exclusive or of digests and of their check sums. Subtracting two tables leaves the digests in which the texts
differ. Cells with a single digest give it up, which takes it out of its two other cells, and so on,
until nothing is left. If digests remain, the pair is tried again with a larger table.

A fingerprint is a small table written as text. Two stored ones can be subtracted and peeled later, which
finds the differing digests of texts that are nearly equal. Larger tables hold only their filled cells as rows. All steps are DataFrame operations; the rows of one
text stay in one partition, so peeling moves no data.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from biaslab.llm.tables import parts_for, read, saved

RUN = r"(?:\S{0,59}[^\s.!?][ \t]+){0,7}\S{1,60}"
PIECE = r"\S{1,4}"
SHORT_CHARS = 250
SLICE_BYTES = 1 << 20
LEAST_CELLS = 1 << 14
STEPS = 6


def _short(text: Column) -> Column:
    return F.length(text) <= SHORT_CHARS


def _of_kind(key: Column, piece: Column) -> Column:
    """Digests of pieces are negative, those of runs are not."""
    return F.when(piece, key.bitwiseOR(F.lit(-(1 << 63)))).otherwise(key.bitwiseAND(F.lit((1 << 63) - 1)))


def digests(text: Column) -> Column:
    """The distinct digests of a text's runs of words, each taken with its occurrence number."""
    runs = F.regexp_extract_all(text, F.lit(RUN), F.lit(0))
    pieces = F.regexp_extract_all(text, F.lit(PIECE), F.lit(0))
    runs = F.transform(runs, lambda run: _of_kind(F.xxhash64(run), F.lit(False)))
    pieces = F.transform(pieces, lambda piece: _of_kind(F.xxhash64(piece, F.lit(1)), F.lit(True)))
    found = F.when(_short(text), F.concat(runs, pieces)).otherwise(runs)
    # A lambda's variable is computed once, however often it is read.
    return F.transform(F.array(found), lambda keys: F.when(F.size(F.array_distinct(keys)) == F.size(keys), keys).otherwise(_numbered(keys)))[0]


def _numbered(keys: Column) -> Column:
    """Every key mixed with how often it came before; first ones stay as they are."""

    def all_of(ordered: Column, starts: Column) -> Column:
        def group(start: Column, number: Column) -> Column:
            size = F.coalesce(F.get(starts, number + 1), F.size(ordered)) - start
            key = F.get(ordered, start)
            return F.transform(F.sequence(F.lit(0), size - 1), lambda n: F.when(n == 0, key).otherwise(_of_kind(F.xxhash64(key, n), key < 0)))

        return F.flatten(F.transform(starts, group))

    def with_starts(ordered: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(0), F.size(ordered) - 1), lambda i: (i == 0) | (F.get(ordered, i) != F.get(ordered, i - 1)))
        return F.transform(F.array(starts), lambda starts: all_of(ordered, starts))[0]

    return F.transform(F.array(F.sort_array(keys)), with_starts)[0]


def _small_cell(key: Column, table: int) -> Column:
    # Two bits of a digest choose its cell in a subtable, other bits for each subtable.
    return F.shiftright(key, 2 * table).bitwiseAND(F.lit(3)) * 3 + table


def fingerprint(keys: Column) -> Column:
    """A table of the digests in three times four cells, as hexadecimal text: for each cell its count
    (4 digits, modulo 65,536), digests (16) and check sums (16)."""

    def shown(own: Column) -> Column:
        zero = F.lit(0).cast("bigint")
        sums = [F.aggregate(own, zero, lambda x, k: x.bitwiseXOR(k)), F.aggregate(own, zero, lambda x, k: x.bitwiseXOR(F.xxhash64(k)))]
        return F.concat(F.lpad(F.hex(F.size(own) % 65536), 4, "0"), *[F.lpad(F.hex(x), 16, "0") for x in sums])

    def cell(number: int) -> Column:
        bits, shift = number // 3, 2 * (number % 3)
        return F.filter(keys, lambda k: k.bitwiseAND(F.lit(3 << shift)) == bits << shift)

    return F.lower(F.array_join(F.transform(F.array(*[cell(number) for number in range(12)]), shown), ""))


def _cell(key: Column, table: int, cells: Column, attempt: int) -> Column:
    return F.pmod(F.xxhash64(key, F.lit(table + 3 * attempt)), cells) * 3 + table


def _peeled(rows: DataFrame, group: list[str], cell_of: Callable[[Column, int], Column], keep: bool) -> DataFrame:
    """Peels tables given as rows (*group, cell, n, k, c). Cells from 0 are what could not be peeled.
    Cells below 0 hold the recovered digests: their number in `n` or, with `keep`, each digest in `k`
    with the side that has it in `n` (1: left, -1: right)."""
    held = (F.col("cell") < 0) | (F.col("n") != 0) | (F.col("k") != 0) | (F.col("c") != 0)

    def summed(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*group, "cell").agg(F.sum("n").alias("n"), F.bit_xor("k").alias("k"), F.bit_xor("c").alias("c")).where(held)

    def item(cell: Column, n: Column, k: Column, c: Column) -> Column:
        return F.struct(cell.cast("bigint").alias("cell"), n.cast("bigint").alias("n"), k.alias("k"), c.alias("c"))

    n, k, c = F.col("n"), F.col("k"), F.col("c")
    zero = F.lit(0).cast("bigint")
    found = item(k.bitwiseOR(F.lit(-(1 << 63))), n, k, c) if keep else item(F.lit(-1), F.lit(1), zero, zero)
    rows = summed(rows)
    for step in range(STEPS):
        # A digest has one cell in each subtable, so taking turns recovers none of them twice.
        table = step % 3
        alone = (F.col("cell") >= 0) & (F.abs("n") == 1) & (F.xxhash64("k") == c) & (F.col("cell") == cell_of(k, table))
        others = [item(cell_of(k, t), -n, k, c) for t in range(3) if t != table]
        out = F.when(alone, F.array(found, *others)).otherwise(F.array(item(F.col("cell"), n, k, c)))
        rows = summed(rows.select(*group, F.explode(out).alias("x")).select(*group, "x.*"))
    return rows


def _subtracted(pairs: DataFrame, keys: list[str], attempt: int, keep: bool) -> DataFrame:
    group = [*keys, "pair", "cells"]
    cells = F.greatest(F.lit(LEAST_CELLS), 4 * (F.size("left") + F.size("right"))).cast("bigint") * (1 << attempt)
    signed = F.concat(F.transform("left", lambda k: F.struct(k.alias("k"), F.lit(1).alias("n"))), F.transform("right", lambda k: F.struct(k.alias("k"), F.lit(-1).alias("n"))))
    rows = pairs.select(*keys, "pair", cells.alias("cells"), F.explode(signed).alias("d")).select(*group, "d.k", "d.n")
    cell_of = lambda key, table: _cell(key, table, F.col("cells"), attempt)
    rows = rows.select(*group, "k", "n", F.xxhash64("k").alias("c"), F.explode(F.array(*[cell_of(F.col("k"), t) for t in range(3)])).alias("cell"))
    return _peeled(rows, group, cell_of, keep)


def differences(pairs: DataFrame, keys: list[str], attempt: int = 0) -> DataFrame:
    """For rows of `keys`, pair, left and right (arrays of distinct digests): how many digests differ
    (`apart`) and how many cells could not be peeled (`stuck`). `keys` begins with the column by
    which the rows are partitioned."""
    rows = _subtracted(pairs, keys, attempt, keep=False)
    return rows.groupBy(*keys, "pair").agg(F.sum(F.when(F.col("cell") < 0, F.col("n")).otherwise(0)).alias("apart"), F.count(F.when(F.col("cell") >= 0, 1)).alias("stuck"))


def differing_digests(versions: DataFrame, key: str, before: str, after: str) -> DataFrame:
    """Rows (`key`, digest, side) for every digest that only one of two texts has: side is 'before'
    or 'after'. Tables that do not peel are tried again at twice the size until all do.

    `key` tells the rows apart. A null text is empty; equal texts, and an empty table, give no rows."""
    text = lambda column: digests(F.coalesce(column, F.lit("")))
    pairs = versions.select(F.col(key).alias("id"), F.lit(0).alias("pair"), text(before).alias("left"), text(after).alias("right"))
    done, attempt = None, 0
    while True:
        rows = saved(_subtracted(pairs, ["id"], attempt, keep=True))
        stuck = rows.where("cell >= 0").select("id").distinct()
        whole = rows.join(stuck, "id", "left_anti")
        done = whole if done is None else done.unionByName(whole)
        if stuck.isEmpty():
            break
        pairs, attempt = pairs.join(stuck, "id", "left_semi"), attempt + 1
    return done.select(F.col("id").alias(key), F.col("k").alias("digest"), F.when(F.col("n") > 0, "before").otherwise("after").alias("side"))


def fingerprint_differences(pairs: DataFrame, key: str, before: str, after: str) -> DataFrame:
    """Rows (`key`, before_only, after_only, whole) from two stored fingerprints alone: the digests
    recovered on each side, and whether these are all. With more than a few differences a small table
    does not peel; then `whole` is false and the texts themselves must be compared."""

    def cells(column: str, sign: int) -> Column:
        number = lambda at, size: F.conv(F.substring(column, at, F.lit(size)), 16, -10).cast("bigint")
        at = lambda i: i * 36 + 1
        return F.transform(F.sequence(F.lit(0), F.lit(11)), lambda i: F.struct(i.cast("bigint").alias("cell"), (sign * number(at(i), 4)).alias("n"), number(at(i) + 4, 16).alias("k"), number(at(i) + 20, 16).alias("c")))

    rows = pairs.select(F.col(key).alias("id"), F.explode(F.concat(cells(before, 1), cells(after, -1))).alias("x")).select("id", "x.*")
    rows = _peeled(rows, ["id"], _small_cell, keep=True)
    side = lambda n: F.sort_array(F.collect_list(F.when((F.col("cell") < 0) & (F.col("n") == n), F.col("k"))))
    found = rows.groupBy("id").agg(side(1).alias("before_only"), side(-1).alias("after_only"), (F.count(F.when(F.col("cell") >= 0, 1)) == 0).alias("whole"))
    none = F.array().cast("array<bigint>")
    rows = pairs.select(F.col(key).alias("id")).join(found, "id", "left")
    return rows.select(F.col("id").alias(key), F.coalesce("before_only", none).alias("before_only"), F.coalesce("after_only", none).alias("after_only"), F.coalesce("whole", F.lit(True)).alias("whole"))


def with_next(docs: DataFrame) -> DataFrame:
    """Rows (slice, place, doc_id, text, keys, next_text, next_keys): each document beside the one
    that follows in descending doc_id, the first following the last.

    Null texts are empty, null ids come last, repeated rows follow each other. Documents are dealt
    into ranges of ids whose upper ends are ids of documents; such a document also goes to the range
    above, where it follows the last one. There is one end for every MB of text, so the ends take eight
    millionths of the texts' size, and a document finds its range among them by halving."""
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    lowest = -(1 << 63)
    at = F.coalesce("doc_id", F.lit(lowest))
    known = docs.agg(F.sum(F.octet_length("text")), F.max(at)).first()
    slices = parts_for(known[0], SLICE_BYTES)
    ends = docs.agg(F.percentile_approx(at, [i / slices for i in range(1, slices)] or [1.0], 100 * slices)).first()[0] or []
    ends = sorted(set(ends) - {known[1]})
    steps = F.array(*[F.lit(1 << bit) for bit in reversed(range(len(ends).bit_length()))]).cast("array<int>")
    ends = (F.split(F.lit(",".join(map(str, ends))), ",") if ends else F.array()).cast("array<bigint>")
    number = F.aggregate(steps, F.lit(0), lambda below, step: F.when(F.get(ends, below + step - 1) < F.col("at"), below + step).otherwise(below))
    place = lambda slice_, turn: F.struct(slice_.alias("slice"), F.lit(turn).alias("turn"))
    none = F.array().cast("array<struct<slice:int,turn:int>>")
    places = F.concat(F.array(place(number, 0)), F.when(F.get(ends, number) == F.col("at"), F.array(place(number + 1, 1))).otherwise(none), F.when(F.col("at") == known[1], F.array(place(F.lit(0), 2))).otherwise(none))
    rows = docs.withColumn("at", at).select("doc_id", "text", F.explode(places).alias("p")).select("doc_id", "text", "p.*")
    # A join further on asks for this; said here, both of its sides read one shuffle of the texts.
    rows = rows.where("slice is not null")
    rows = rows.repartition(slices, "slice").withColumn("keys", digests(F.col("text")))
    order = Window.partitionBy("slice").orderBy("turn", F.desc_nulls_last("doc_id"), "text")
    rows = rows.select("slice", "turn", "doc_id", "text", "keys", F.row_number().over(order).alias("place"), F.lead("text").over(order).alias("next_text"), F.lead("keys").over(order).alias("next_keys"))
    return rows.where("turn = 0").drop("turn")


def compared(docs: DataFrame) -> DataFrame:
    """Fingerprints of each text and of its edited version, whose last third is replaced by the
    beginning of the next text, and how alike the text is to its edited version and to the next."""
    rows = with_next(docs)
    chars = F.length("text")
    third = F.floor(chars / 3).cast("int")
    rows = rows.withColumn("edited", F.concat(F.substring("text", F.lit(1), chars - third), F.substring("next_text", F.lit(1), third)))
    keys = ["slice", "place"]

    def common(own: Column, text: str, other: str) -> Column:
        # A short text and a long one share only runs.
        return F.when(_short(F.col(text)) == _short(F.col(other)), own).otherwise(F.filter(own, lambda k: k >= 0))

    rows = rows.withColumn("edited_keys", digests(F.col("edited"))).withColumn("next_text", F.coalesce("next_text", F.lit("")))
    sides = [(common(F.col("keys"), "text", other), common(F.col(others), "text", other)) for other, others in (("edited", "edited_keys"), ("next_text", "next_keys"))]
    both = [(F.size(left) + F.size(right)).alias(f"both{n}") for n, (left, right) in enumerate(sides)]
    pairs = rows.select(*keys, F.explode(F.array(*[F.struct(F.lit(n).alias("pair"), left.alias("left"), right.alias("right")) for n, (left, right) in enumerate(sides)])).alias("p")).select(*keys, "p.*")
    shown = rows.select(*keys, "doc_id", chars.cast("bigint").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"), fingerprint(F.col("keys")).alias("fingerprint"), fingerprint(F.col("edited_keys")).alias("edited_fingerprint"), *both)

    def by_text(found: DataFrame) -> DataFrame:
        apart = [F.sum(F.when(F.col("pair") == n, F.col("apart"))).alias(f"apart{n}") for n in (0, 1)]
        return found.groupBy(*keys).agg(*apart, F.sum("stuck").alias("stuck"))

    # One plan for texts and differences, so that the texts are dealt out once.
    result, attempt = saved(shown.join(by_text(differences(pairs, keys)), keys, "left")), 0
    while result.where("stuck > 0").limit(1).count():
        attempt += 1
        stuck = result.where("stuck > 0")
        again = by_text(differences(pairs.join(stuck.select(*keys), keys, "left_semi"), keys, attempt))
        result = saved(result.where("stuck is null or stuck = 0").unionByName(stuck.drop("apart0", "apart1", "stuck").join(again, keys)))
    alike = lambda n: F.when(F.col(f"both{n}") == 0, 1.0).otherwise(1 - F.coalesce(f"apart{n}", F.lit(0)) / F.col(f"both{n}"))
    return result.select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", alike(0).alias("near_edited"), alike(1).alias("near_next"))


def version_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint beside that of an edited version and its likeness to both."""
    return compared(read(spark, data_dir, "documents"))
