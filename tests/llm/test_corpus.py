"""Corpus operators against plain calculations on small made-up rows, odd ones among them."""

import hashlib
import os
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from biaslab.llm import exchange, fingerprints, language_model, mixing, nearest, packing, pages, quality, repeats, simhash, toxicity

RNG = np.random.default_rng(5)
WORDS = ["".join(RNG.choice(list("abcdefghij"), 6)) for _ in range(300)]


def prose(n: int) -> str:
    return " ".join(RNG.choice(WORDS, n)) + "."


SHARED = prose(90)
TEXTS = [None, "", "one", " \n\t ", prose(40), prose(3000), SHARED, prose(30) + SHARED + prose(20), SHARED, "ab " * 400, "é" * 500, *[prose(60) for _ in range(9)]]
SCHEMA = "doc_id long, text string, source string, n_chars long, score double, part int, kept string"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, [None, "x", "y"][i % 3], len(t or ""), 0.5, 7, "k") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def test_repeats_match_brute_force(docs, empty):
    data = [(t or "").encode() for t in TEXTS]
    seen = {}
    for i, d in enumerate(data):
        for p in range(len(d) - 399):
            seen.setdefault(d[p : p + 400], []).append((i, p))
    gone = [set() for _ in data]
    for places in seen.values():
        for i, p in places if len(places) > 1 else ():
            gone[i].update(range(p, p + 400))
    out = {r["doc_id"]: bytes(r["kept"]) for r in repeats.remove_repeats(docs).collect()}
    assert out == {i: bytes(b for p, b in enumerate(d) if p not in gone[i]) for i, d in enumerate(data)}
    assert repeats.without_repeats(docs).columns == docs.columns
    assert repeats.remove_repeats(empty).count() == 0


def test_repeated_words_go_whatever_their_spacing(spark):
    words = prose(60).split()
    texts = [" ".join(words), "Start: " + "\n ".join(words).upper() + "\tend é", " ".join(words[:50]), prose(70), None, prose(9) + " " + " ".join(words[5:56]) + " x"]
    rows = spark.createDataFrame([(i, t, i, "r", "k") for i, t in enumerate(texts)], "doc_id int, text string, n_chars int, removed string, kept string")
    out = {r["doc_id"]: r for r in repeats.without_repeats(rows, 51, words=True).collect()}
    want = ["", "Start: \tend é", texts[2], texts[3], "", texts[5].replace(" ".join(words[5:56]), "")]
    assert [out[i]["text"] for i in range(6)] == want and [out[i]["n_chars"] for i in range(6)] == list(map(len, want))
    assert {(r["removed"], r["kept"]) for r in out.values()} == {("r", "k")}


def test_simhash_groups_match_all_pairs(docs, empty):
    out = simhash.near_duplicates(docs, 4, 4).collect()
    prints = {r["doc_id"]: r["fp"] & (1 << 64) - 1 for r in out}
    words = TEXTS[4].encode().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in range(len(words) - 3)]
    assert prints[4] == sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))
    root = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4:
                    root[a] = root[b] = min(root[a], root[b])
    assert {r["doc_id"]: r["component_id"] for r in out} == root
    assert {r["doc_id"] for r in simhash.without_near_duplicates(docs.union(docs)).collect()} == set(root.values())
    assert simhash.without_near_duplicates(docs.union(docs)).count() == len(set(root.values()))
    assert simhash.near_duplicates(empty, 4, 4).count() == 0


def test_mixture_meets_targets_and_limits(docs, empty):
    out = mixing.mixed_sizes(docs).toPandas()
    assert len(out) == len(TEXTS) and (out["taken"] <= 2 * out["size"]).all()
    assert abs(out["taken"].sum() - 1.5 * out["size"].sum()) < 3 * mixing.BLOCK_WORDS
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.agg(F.sum(F.regexp_count("text", F.lit(r"\S+")))).first()[0] == out["taken"].sum()
    assert mixing.mixed_sizes(empty).count() == 0


def test_packing_places_every_token_once(docs, empty):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    out = packing.pack(packing.token_pieces(docs.select("doc_id", "text"), file)).toPandas().sort_values(["sequence_id", "offset"])
    assert (out["offset"] == out.groupby("sequence_id")["length"].cumsum() - out["length"]).all()
    assert out.groupby("sequence_id")["length"].sum().max() <= 2048
    from tokenizers import Tokenizer

    ids = np.array(Tokenizer.from_file(file).encode(TEXTS[10], add_special_tokens=False).ids + [0], "<u4")
    assert out[(out["doc_id"] == 10) & (out["piece"] == 0)]["ids_crc32"].item() == zlib.crc32(ids[:2048].tobytes())
    named = packing.pack(packing.token_pieces(docs.selectExpr("doc_id", "text", "'r' as rank", "'s' as slice", "1 as offset"), file))
    assert {(r["rank"], r["slice"]) for r in named.collect()} == {("r", "s")} and len(set(named.columns)) == len(named.columns)
    assert packing.pack(packing.token_pieces(empty.select("doc_id", "text"), file)).count() == 0


def test_plan_is_best_fit_for_many_equal_lengths():
    def rooms_one_by_one(counts, capacity):
        rooms = []
        for length in sorted(counts, reverse=True):
            for _ in range(counts[length]):
                fitting = [(room, i) for i, room in enumerate(rooms) if room >= length]
                if not fitting:
                    rooms.append(capacity)
                rooms[min(fitting)[1] if fitting else -1] -= length
        return sorted(rooms)

    drawn = [({int(n): int(RNG.integers(1, 60)) for n in RNG.integers(1, 101, 9)}, 100) for _ in range(30)]
    for counts, capacity in [({1548: 2, 240: 2, 160: 3}, 2048), ({1548: 50, 240: 50, 160: 75}, 2048), *drawn]:
        rooms, placed = {}, dict.fromkeys(counts, 0)
        lines = packing.best_fit_plan(counts, capacity).to_dict("records")
        for line, following in zip(lines, [*lines[1:], {"length": None}]):
            end = following["from_rank"] if following["length"] == line["length"] else counts[line["length"]]
            for n in range(end - line["from_rank"]):
                at = line["first_bin"] + n // line["each"]
                assert capacity - rooms.get(at, capacity) == line["offset"] + n % line["each"] * line["length"]
                rooms[at] = rooms.get(at, capacity) - line["length"]
                placed[line["length"]] += 1
        assert placed == counts and sorted(rooms.values()) == rooms_one_by_one(counts, capacity)


def test_base_scores_are_exact(docs, empty):
    from collections import Counter

    words = [(t or "").lower().encode().split() + [None] for t in TEXTS]
    counts = Counter(w for i, x in enumerate(words) if i % 2 for w in x)
    total, kinds = sum(counts.values()), len(counts)
    for r in language_model.language_model_scores(docs, F.col("doc_id") % 2 == 1).collect():
        own = words[r["doc_id"]]
        assert r["n_tokens"] == len(own) and r["n_known"] == sum(counts[w] > 0 for w in own) and r["train_tokens"] == total
        assert r["base_score"] == pytest.approx(sum(np.log10((counts[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in own))
        assert r["score"] < 0
    assert language_model.language_model_scores(empty, F.lit(True)).count() == 0


def test_unseen_bigrams_stay_unseen_in_any_number_of_ranges(docs, monkeypatch):
    names = np.unique(RNG.integers(0, 1 << 63, 40_000, dtype=np.uint64) * np.uint64(2))
    edges = np.searchsorted(names, np.arange(5, dtype=np.uint64)[:4] << np.uint64(62)).tolist() + [len(names)]
    data = {b: language_model.filter_bucket(names[edges[b] : edges[b + 1]], np.full(edges[b + 1] - edges[b], 3)) for b in range(4)}
    ranges = language_model.bucket_ranges({b: len(x) for b, x in data.items()}, 2 * len(data[0]) + 2000)
    assert len(ranges) > 1 and sum(ranges, []) == [0, 1, 2, 3]
    for own in ranges:
        some = language_model.CountFilter(own, [len(data[b]) for b in own], b"".join(data[b] for b in own), 2)
        seen = names[edges[own[0]] : edges[own[-1] + 1]]
        assert (language_model.STEPS[some.steps(seen) - 1] >= 3).all()
        assert (some.steps(seen + np.uint64(1)) > 0).mean() < 0.06

    def scores():
        return {r["doc_id"]: r["score"] for r in language_model.language_model_scores(docs, F.col("doc_id") % 2 == 1).collect()}

    whole, sent = scores(), []
    monkeypatch.setattr(language_model, "MOST_SENT_BYTES", 1000)
    monkeypatch.setattr(language_model, "bucket_ranges", lambda *a, f=language_model.bucket_ranges: sent.extend(f(*a)) or sent)
    assert scores() == pytest.approx(whole) and len(sent) > 2


def test_scores_do_not_depend_on_how_texts_are_dealt(docs, monkeypatch):
    def scores(rows):
        return {r["doc_id"]: r["score"] for r in language_model.language_model_scores(rows, F.col("doc_id") % 2 == 1).collect()}

    whole = scores(docs.coalesce(1))
    monkeypatch.setattr(exchange, "PART_BYTES", 3000)
    assert scores(docs.repartition(6)) == pytest.approx(whole)


def test_nearest_match_all_products(spark, monkeypatch):
    monkeypatch.setattr(nearest, "SHARD_ROWS", 60)
    monkeypatch.setattr(nearest, "LEAF_ROWS", 16)
    monkeypatch.setattr(nearest, "QUERY_ROWS", 4)
    monkeypatch.setattr(nearest, "TOGETHER", 3)
    x = np.vstack([RNG.integers(-9, 9, (150, 8)), np.ones((30, 8), int)])
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, []), (None, [1] * 8)]
    out = nearest.largest_products(spark.createDataFrame(rows, "vec_id long, vector array<long>"), F.col("vec_id") % 20 == 0, 5).toPandas()
    for q in range(0, 180, 20):
        best = sorted((-int(x[q] @ x[j]), j) for j in range(180) if j != q)[:5]
        found = out[out["query_id"] == q].sort_values("rank")
        assert list(zip(-found["score"], found["vec_id"])) == best


def test_fingerprints_tell_versions_apart(docs, empty):
    out = {r["doc_id"]: r for r in fingerprints.compared(docs).collect()}
    texts = [t or "" for t in TEXTS]
    for i, text in enumerate(texts):
        following, third = texts[i - 1], len(text) // 3
        edited = text[: len(text) - third] + following[:third]
        assert out[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= out[i]["near_next"] <= 1
    assert out[5]["near_edited"] > 0.5 > out[5]["near_next"]
    assert out[6]["fingerprint"] == out[8]["fingerprint"] != out[7]["fingerprint"]
    assert fingerprints.compared(empty).count() == 0


def test_repeated_lines_count_in_fingerprints(spark):
    line = "The same eight words stand on every line.\n"
    texts = [prose(9000), line * 1000, line * 10, line * 1000]
    out = {r["doc_id"]: r for r in fingerprints.compared(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert out[1]["fingerprint"] == out[3]["fingerprint"] != out[2]["fingerprint"]
    assert 0.5 < out[1]["near_edited"] < 0.8
    assert out[2]["near_next"] == pytest.approx(20 / 1010, abs=0.002)


def test_likeness_is_the_share_of_equal_digests(spark):
    texts = [prose(400), prose(12)[:42], prose(9)[:32], "twelve chars", prose(40)[:260], "ok", None]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = fingerprints.compared(frame).toPandas().set_index("doc_id")
    versions = [(i, t or "", (t or "")[: len(t or "") - len(t or "") // 3] + (texts[i - 1] or "")[: len(t or "") // 3]) for i, t in enumerate(texts)]
    found = spark.createDataFrame(versions, "doc_id long, before string, after string")
    found = found.select("doc_id", *[fingerprints.digests(F.col(c)).alias(c) for c in ("before", "after")]).collect()
    for i, before, after in found:
        if (len(versions[i][1]) <= fingerprints.SHORT_CHARS) != (len(versions[i][2]) <= fingerprints.SHORT_CHARS):
            before, after = ([k for k in keys if k >= 0] for keys in (before, after))
        expected = 1 - len(set(before) ^ set(after)) / (len(before) + len(after)) if before or after else 1.0
        assert out["near_edited"][i] == pytest.approx(expected)
    assert (out["near_edited"][:4] > 0.3).all()


def test_differing_digests_are_recovered(spark):
    long = prose(5000)
    texts = [(0, long, long + " A new end."), (1, long, prose(5000)), (2, "same", "same"), (3, None, "one"), (4, None, None)]
    frame = spark.createDataFrame(texts, "id long, before string, after string")
    cut = {r["id"]: (r["b"], r["a"]) for r in frame.select("id", *[fingerprints.digests(F.coalesce(c, F.lit(""))).alias(c[0]) for c in ("before", "after")]).collect()}
    expected = {(i, k, side) for i, (b, a) in cut.items() for side, keys in (("before", set(b) - set(a)), ("after", set(a) - set(b))) for k in keys}
    out = [tuple(r) for r in fingerprints.differing_digests(frame, "id", "before", "after").collect()]
    assert len(out) == len(expected) and set(out) == expected
    stored = frame.select("id", *[fingerprints.fingerprint(fingerprints.digests(F.coalesce(c, F.lit("")))).alias(c) for c in ("before", "after")])
    small = {r["id"]: r for r in fingerprints.fingerprint_differences(stored, "id", "before", "after").collect()}
    assert small[0]["whole"] and {(0, k, "after") for k in small[0]["after_only"]} | {(0, k, "before") for k in small[0]["before_only"]} == {e for e in expected if e[0] == 0}
    assert not small[1]["whole"] and small[2]["whole"] and small[2]["before_only"] == small[2]["after_only"] == []
    assert fingerprints.differing_digests(frame.where("false"), "id", "before", "after").count() == 0


def test_main_text_leaves_page_furniture_out(spark):
    page = '<body><nav><ul><li><a href="/">Home</a></ul></nav><article><h1>Big &amp; new</h1><p>First<br>line.<p>Second  one.</article><div class="comments"><p>Nice.</p></div><footer>(c)</footer>'
    frame = spark.createDataFrame([(page,), (None,), ("",), ("<p",)], "html string")
    out = [r[0] for r in frame.select(pages.main_text(spark, F.col("html"), pages.train(pages.labelled_pages()))).collect()]
    assert out == ["Big & new\n\nFirst line.\n\nSecond one.", "", "", ""]


def test_article_keeps_formulas_and_fallback_texts(spark):
    # A made-up page: text for browsers without scripts stands inside the article and in a notice.
    article = "<article><h1>Sums</h1><p>Then <math><mi>x</mi><mo>+</mo><mn>1</mn></math> is even.</p><noscript><p>The chart shows how the sum grows.</p></noscript><object data='a.pdf'><p>The table as text.</p></object></article>"
    page = f"<html><body><nav><ul><li><a href='/'>Home</a></li></ul></nav>{article}<footer><noscript>Switch scripts on.</noscript></footer></body></html>"
    frame = spark.createDataFrame([(page,)], "html string")
    out = frame.select(pages.main_text(spark, F.col("html"), pages.train(pages.labelled_pages()))).first()[0]
    assert out == "Sums\n\nThen x+1 is even.\n\nThe chart shows how the sum grows.\n\nThe table as text."


def test_classifiers_learn_and_score_odd_texts(spark, docs):
    # Made-up insults and junk.
    rows = [(i, prose(30) + (" vilewort " if i % 4 == 0 else " ") + prose(5) if i % 3 else "x x x x x x x x", int(i % 4 == 0 and i % 3 > 0), int(i % 3 > 0)) for i in range(300)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int")
    model = toxicity.toxicity_model(frame.drop("toxic", "quality"), frame.select("doc_id", "toxic"))
    scored = frame.select("toxic", toxicity.toxicity_of(spark, F.col("text"), model).alias("s")).toPandas()
    assert ((scored["s"] >= 0.7) == (scored["toxic"] == 1)).mean() > 0.97
    score = quality.compiled(*quality.quality_rules(frame.drop("toxic", "quality"), frame.select("doc_id", "quality")))
    scored = quality.text_statistics(frame).select("quality", score.alias("s")).toPandas()
    assert ((scored["s"] >= 0.5) == (scored["quality"] == 1)).mean() > 0.97
    assert quality.text_statistics(docs).select(score.alias("s")).where("s between 0 and 1").count() == len(TEXTS)
    assert docs.select(toxicity.toxicity_of(spark, F.col("text"), model).alias("s")).where("s between 0 and 1").count() == len(TEXTS)
