"""Clustering, whitening and line rules against plain calculations, odd rows among them."""

import re
from collections import Counter

import numpy as np
import pytest

from biaslab.llm import centroids, line_rules, vectors, whitening

RNG = np.random.default_rng(11)
EMBEDDED = "vec_id long, embedding array<float>, vector string"


@pytest.fixture(scope="module")
def embeddings(spark):
    rows = [(i, (RNG.normal(size=6) * [1, 2, 3, 1, 1, 5]).tolist(), "x") for i in range(900)]
    rows += rows[:40] + [(901, rows[5][1], "x"), (None, rows[6][1], None), (902, None, "x"), (903, [], "x")]
    rows += [(904, [1.0, None, 1.0, 1.0, 1.0, 1.0], "x"), (905, [float("nan")] * 6, "x"), (906, [float("-inf")] * 6, "x"), (907, [1.0, 2.0], "x")]
    return vectors.whole_vectors(spark.createDataFrame(rows, EMBEDDED).repartition(5), 16)


def test_whole_vectors_leave_out_what_is_not_finite(embeddings):
    rows = embeddings.collect()
    assert len(rows) == 943 and {r["vec_id"] for r in rows} >= {None, 901, 907}
    assert all(isinstance(x, int) for x in rows[0]["vector"])


@pytest.mark.parametrize("width", [2, 4, 32])
def test_clusters_match_plain_rounds(embeddings, width):
    x = [(r["vec_id"], r["vector"]) for r in embeddings.collect() if len(r["vector"]) == 6]
    starts = centroids.first_by_hash(embeddings.where("size(vector) = 6"), 7, seed=2)
    starts[-1] = 10**6  # never the nearest, so it has to stay
    points, centres = np.array([v for _, v in x]), starts.copy()
    nearest = lambda: ((points[:, None] - centres) ** 2).sum(2)
    for _ in range(4):
        at = nearest().argmin(1)
        for c in set(at.tolist()):
            centres[c] = points[at == c].sum(0) // (at == c).sum()
    out, found = centroids.centroid_clusters(embeddings, starts, 4, width)
    assert (found == centres).all() and (found[-1] == 10**6).all()
    want = Counter((i, int(d.argmin()), int(d.min())) for (i, _), d in zip(x, nearest()))
    assert Counter(map(tuple, out.collect())) == want


def test_clusters_of_nothing(embeddings):
    assert centroids.centroid_clusters(embeddings, np.empty((0, 6), np.int64), 2)[0].count() == 0
    assert centroids.centroid_clusters(embeddings.where("false"), np.ones((2, 6), np.int64), 2)[0].count() == 0
    with pytest.raises(Exception, match="too large"):
        centroids.centroid_clusters(embeddings.selectExpr("vec_id", "transform(vector, x -> 1L << 40) as vector"), np.ones((1, 6), np.int64), 1)


@pytest.mark.parametrize("bits", [3, 20, 40])
def test_cross_products_are_exact(bits):
    x = RNG.integers(0, 1 << bits, (77, 4))
    assert (whitening.cross_products(x, np.array([bits, bits, bits + 1, bits])) == x.T.astype(object) @ x.astype(object)).all()


def test_whitening_matches_numpy(embeddings):
    rows = whitening.whiten(embeddings, 3).toPandas()
    all_rows = [(r["vec_id"], tuple(r["vector"])) for r in embeddings.collect() if len(r["vector"]) == 6]
    x = np.array(sorted({v for _, v in all_rows}))
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    assert len(rows) == 3 * len(all_rows) and set(rows["n"]) == {len(x)}
    assert rows["identity_error"].nunique() == 1 and rows["identity_error"].max() < 1e-9
    of = {i: np.array(v) for i, v in all_rows}
    for component in (1, 2, 3):
        own = rows[(rows["component"] == component) & rows["vec_id"].notna()]
        want = np.array([(of[i] - x.mean(0)) @ axes[:, -component] / np.sqrt(values[-component]) for i in own["vec_id"]])
        assert np.allclose(np.abs(own["whitened"]), np.abs(want)) and abs(np.corrcoef(own["whitened"], want)[0, 1]) > 1 - 1e-9
        assert np.allclose(own["explained"], values[-component] / values.sum())
        assert [int(((len(x) * of[i] - x.sum(0)) ** 2).sum()) for i in own["vec_id"]] == own["deviation"].tolist()


def test_whitening_without_variance(embeddings, spark):
    assert whitening.whiten(embeddings.where("false"), 4).count() == 0
    flat = spark.createDataFrame([(1, [5, 1]), (2, [5, 3]), (2, [5, 3])], "vec_id long, vector array<long>")
    rows = {(r["vec_id"], r["component"]): r for r in whitening.whiten(flat, 4).collect()}
    assert len(rows) == 4 and abs(rows[1, 1]["whitened"]) == pytest.approx(1) and rows[1, 2]["whitened"] is None
    assert whitening.whiten(flat.limit(1), 4).first()["whitened"] is None


WORDS = ["".join(RNG.choice(list("abcdef"), 5)) for _ in range(400)]
prose = lambda n: " ".join(RNG.choice(WORDS, n))
MENU = "Home  page 12 | About us and much more of the same"
TEXTS = [None, "", "one", " \n\t ", prose(25), "#a $b\x0b<c> \n#a $b\x0b<c>\n#A", prose(12) + "\n" + prose(9) + "\n" + prose(3000) + " " + "x y " * 2000]
TEXTS += [(t := prose(10)) + " " + prose(15) + "\n" + t, "x " * 30, "é\U0001F600 " * 25, *[prose(30) + "\n" + MENU.replace("12", str(i)) for i in range(30)]]
TEXTS += [MENU + "\n" + MENU.upper() + "\n\n" + prose(12)] + [prose(40)] * 50


def statistics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    inside = {i + j for i in range(len(words) - 7) if runs[tuple(words[i : i + 8])] > 1 for j in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 20 or 100 * len(inside) > 30 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside), failed


@pytest.fixture(scope="module")
def texts(spark):
    rows = [(i, t, "h" if i > 3 else None, "own", i) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, name string, lines int")


def test_statistics_match_a_plain_count(texts):
    rows = {r["doc_id"]: r["quality"] for r in line_rules.judged(texts).collect()}
    assert {i: tuple(q[f] for f in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")) for i, q in rows.items()} == {i: statistics(t) for i, t in enumerate(TEXTS)}


def test_only_lines_of_many_documents_go(texts):
    out = line_rules.judged(texts)
    assert out.columns == [*texts.columns, "quality"] and {r["name"] for r in out.collect()} == {"own"}
    rows = {r["doc_id"]: r["quality"] for r in out.collect()}
    assert rows[10]["rest"] == TEXTS[10].split("\n")[0] and rows[10]["kept"]
    assert rows[40]["rest"] == "\n" + TEXTS[40].split("\n")[-1] and not rows[40]["base_failed"] and not rows[40]["kept"]
    assert all(rows[i]["kept"] and rows[i]["rest"] == TEXTS[i] for i in range(41, 91))  # copies are one document
    assert line_rules.judged(texts.where("false")).count() == 0
    assert line_rules.judged(texts.union(texts)).where("quality.kept").count() == 2 * sum(q["kept"] for q in rows.values())
