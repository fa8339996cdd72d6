"""Main text of web pages, by a graphical model over the tree of block elements.

Every block element is boilerplate, frame (around the article) or content. What an element looks like
speaks for each state, and pairs of states for parent and child are more or less likely. Messages
passed up and then down the tree give exact marginals; blocks of text whose element is most likely
content make the article. Weights are trained on labelled pages, built here from common layouts."""

from __future__ import annotations

import re
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.functions import arrow_udf

from biaslab.llm.tables import read

BOILERPLATE, FRAME, CONTENT = range(3)
TOKEN = re.compile(r"""<!--.*?(?:-->|$)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|$)|<[!?/][^>]*(?:>|$)""", re.S)
RAW = re.compile(r"script|style|template|iframe|textarea|select|svg|canvas|audio|video|title", re.I)
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr "
    # Formulas are read as running text.
    "math annotation maction menclose merror mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Start tags that end an open element of the listed kinds.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}, "body": {"head"}}
HOLDERS = frozenset("ul ol dl table div article section main aside nav form body html blockquote".split())
NAMED = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


class Tree:
    """Block elements of a page in order: parents, depths and features, and its blocks of text."""

    def __init__(self, html: str):
        self.parents, self.depths, self.features, self.links, self.sizes = [], [], [], [], []
        self.blocks: list[tuple[int, str]] = []
        self.open: list[tuple[str, int]] = []
        self._add("document", "")
        text, in_link, at = [], False, 0
        while match := TOKEN.search(html, at):
            self._text(text, html[at : match.start()], in_link)
            at = match.end()
            close, tag, attributes = match.group(1, 2, 3) if match.group(2) else match.group(4, 5, 6)
            if not tag:
                continue
            tag = tag.lower()
            if RAW.fullmatch(tag):
                if not close and not attributes.endswith("/"):
                    end = re.compile(rf"</{tag}[^>]*(?:>|$)", re.I).search(html, at)
                    at = end.end() if end else len(html)
                continue
            if tag in INLINE:
                if tag == "a":
                    in_link = not close
                if tag == "br":
                    text.append(" ")
                continue
            self._block(text)
            if close:
                self._close({tag}, set())
            else:
                self._close({"p"}, HOLDERS - {"body", "html"} if tag != "p" else set(), once=True)
                if tag in CLOSES:
                    self._close(CLOSES[tag], HOLDERS - {tag}, once=tag != "tr")
                if tag not in EMPTY:
                    self._add(tag, attributes)
        self._text(text, html[at:], in_link)
        self._block(text)

    def _add(self, tag: str, attributes: str) -> None:
        self.parents.append(self.open[-1][1] if self.open else -1)
        self.depths.append(len(self.open))
        names = {f"tag {tag}"}
        for found in NAMED.findall(attributes):
            names.update(f"named {word}" for word in re.findall("[a-z]+", "".join(found).lower()))
        self.features.append(names)
        self.links.append(0)
        self.sizes.append(0)
        self.open.append((tag, len(self.parents) - 1))

    def _close(self, tags: set[str], limits: set[str], once: bool = True) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] in tags:
                del self.open[i:]
                return
            if self.open[i][0] in limits:
                return

    def _text(self, text: list[str], piece: str, in_link: bool) -> None:
        if piece:
            text.append(piece)
            size = len(piece.strip())
            self.sizes[self.open[-1][1]] += size
            self.links[self.open[-1][1]] += size * in_link

    def _block(self, text: list[str]) -> None:
        joined = " ".join(unescape("".join(text)).split())
        if joined:
            self.blocks.append((self.open[-1][1], joined))
        text.clear()

    def all_features(self) -> list[set[str]]:
        for names, links, size in zip(self.features, self.links, self.sizes):
            if size:
                names.add("text long" if size > 80 else "text short")
                names.add("mostly links" if 2 * links > size else "few links")
        return self.features


class Model:
    def __init__(self, names: dict[str, int], weights: np.ndarray, pairs: np.ndarray):
        self.names, self.weights, self.pairs = names, weights, pairs

    def marginals(self, trees: list[Tree]) -> tuple[np.ndarray, np.ndarray, np.ndarray, tuple]:
        """(state probabilities of all elements, expected pairs, first element of each tree, (elements,
        features) that are set). Messages of all trees pass level by level."""
        sizes = np.array([len(t.parents) for t in trees])
        first = np.cumsum(sizes) - sizes
        parent = np.concatenate([np.array(t.parents) + f for t, f in zip(trees, first)])
        depth = np.concatenate([t.depths for t in trees])
        set_ = [(i, self.names[n]) for i, names in enumerate(x for t in trees for x in t.all_features()) for n in names if n in self.names]
        element, feature = np.array(set_, np.int64).reshape(-1, 2).T
        up = np.zeros((len(parent), 3))
        np.add.at(up, element, self.weights[feature])
        sent = np.zeros_like(up)
        order = np.argsort(depth, kind="stable")
        levels = np.split(order, np.searchsorted(depth[order], np.arange(1, depth.max() + 1)))
        for level in levels[:0:-1]:
            sent[level] = np.logaddexp.reduce(self.pairs[None] + up[level][:, None, :], axis=2)
            np.add.at(up, parent[level], sent[level])
        belief, expected = up.copy(), np.zeros((3, 3))
        for level in levels[1:]:
            rest = belief[parent[level]] - sent[level]
            both = rest[:, :, None] + self.pairs[None] + up[level][:, None, :]
            belief[level] = np.logaddexp.reduce(both, axis=1)
            expected += np.exp(both - np.logaddexp.reduce(both, axis=(1, 2))[:, None, None]).sum(0)
        return np.exp(belief - np.logaddexp.reduce(belief, axis=1)[:, None]), expected, first, (element, feature)

    def texts(self, pages: list[str]) -> list[str]:
        trees = [Tree(page) for page in pages]
        chances, _, first, _ = self.marginals(trees)
        content = chances.argmax(1) == CONTENT
        return ["\n\n".join(text for node, text in tree.blocks if content[at + node]) for tree, at in zip(trees, first.tolist())]


def labelled_pages(count: int = 400, seed: int = 2) -> list[tuple[str, list[int]]]:
    """Pages in common layouts with the state of each block element. They are made up for training."""
    rng = np.random.default_rng(seed)
    pick = lambda *options: options[rng.integers(len(options))]
    words = lambda n: " ".join("word" for _ in range(max(1, n)))
    pages = []
    for _ in range(count):
        html, states = [], [BOILERPLATE]

        def put(state: int, tag: str, inside, attributes: str = "") -> None:
            html.append(f"<{tag}{attributes}>")
            states.append(state)
            inside() if callable(inside) else html.append(inside)
            html.append(f"</{tag}>")

        named = lambda *names: f' {pick("class", "id")}="{pick(*names)}"'
        link = lambda: f'<a href="/x">{words(rng.integers(1, 5))}</a>'
        items = lambda: put(BOILERPLATE, "ul", lambda: [put(BOILERPLATE, "li", link()) for _ in range(rng.integers(1, 8))])
        prose = lambda: [put(BOILERPLATE, "p", words(rng.integers(1, 80))) for _ in range(rng.integers(1, 4))]

        def aside() -> None:
            kind = rng.integers(9)
            if kind == 0:
                put(BOILERPLATE, pick("nav", "div"), items, named("menu", "nav", "navigation", "breadcrumb", "navbar"))
            elif kind == 1:
                put(BOILERPLATE, "nav", items)
            elif kind == 2:
                put(BOILERPLATE, pick("aside", "div"), pick(items, prose), named("sidebar", "related", "widget", "aside", "recommended"))
            elif kind == 3:
                put(BOILERPLATE, "div", pick(prose, words(rng.integers(2, 40))), named("ad", "ads", "advert", "advertisement", "banner", "promo", "sponsored", "sponsor"))
            elif kind == 4:
                put(BOILERPLATE, "div", pick(prose, words(rng.integers(2, 40))), named("notice", "cookie", "cookie-notice", "consent", "alert", "popup", "modal", "share", "social"))
            elif kind == 5:
                put(BOILERPLATE, "form", pick(prose, words(rng.integers(1, 20))), pick("", named("subscribe", "newsletter", "search", "login")))
            elif kind == 6:
                comment = lambda: put(BOILERPLATE, pick("div", "li", "article"), pick(prose, words(rng.integers(2, 60))), named("comment", "reply", "comment-body"))
                put(BOILERPLATE, pick("section", "div", "ol"), lambda: [comment() for _ in range(rng.integers(1, 5))], named("comments", "comment-list", "discussion", "responses"))
            elif kind == 7:
                put(BOILERPLATE, "aside", pick(prose, items))
            else:
                put(BOILERPLATE, pick("header", "footer"), pick(prose, items, words(rng.integers(2, 40))))

        def article() -> None:
            if rng.random() < 0.8:
                put(CONTENT, pick("h1", "h1", "h2"), words(rng.integers(1, 12)))
            for _ in range(rng.integers(1, 9)):
                kind = rng.random()
                if kind < 0.72:
                    put(CONTENT, "p", words(rng.integers(1, 90)) + (link() if rng.random() < 0.2 else ""))
                elif kind < 0.8:
                    put(CONTENT, pick("h2", "h3", "h4", "pre", "figcaption"), words(rng.integers(1, 9)))
                elif kind < 0.86:
                    put(CONTENT, pick("ul", "ol"), lambda: [put(CONTENT, "li", words(rng.integers(1, 30))) for _ in range(rng.integers(1, 5))])
                elif kind < 0.9:
                    put(CONTENT, pick("blockquote", "section", "div"), lambda: put(CONTENT, "p", words(rng.integers(1, 60))))
                elif kind < 0.93:
                    put(CONTENT, "table", lambda: put(CONTENT, "tr", lambda: [put(CONTENT, "td", words(2)) for _ in range(3)]))
                else:
                    aside()

        def body() -> None:
            for _ in range(rng.integers(0, 4)):
                aside()
            holder = pick(lambda: put(CONTENT, "article", article), lambda: put(CONTENT, "article", article, named("post", "entry", "story")), lambda: put(CONTENT, "div", article, named("content", "article", "post", "entry", "article-body", "post-content", "entry-content", "story", "text")), lambda: put(CONTENT, "main", article), lambda: put(CONTENT, "div", article), lambda: put(CONTENT, "main", lambda: put(CONTENT, "div", article)))
            inner = lambda: [aside() if rng.random() < 0.4 else None, holder(), aside() if rng.random() < 0.5 else None]
            if rng.random() < 0.5:
                put(FRAME, pick("div", "main", "section"), inner, pick("", named("wrapper", "container", "page", "layout")))
            else:
                inner()
            for _ in range(rng.integers(0, 4)):
                aside()

        html.append("<html>")
        states[0] = FRAME
        states.append(FRAME)
        put(BOILERPLATE, "head", "<title>word</title>")
        put(FRAME, "body", body)
        pages.append(("".join(html), states))
    return pages


def train(pages: list[tuple[str, list[int]]], steps: int = 250, rate: float = 0.1) -> Model:
    """Ascends the likelihood of the labelled states: their counts less those the messages expect."""
    trees = [Tree(html) for html, _ in pages]
    states = np.concatenate([s for _, s in pages])
    names = {n: i for i, n in enumerate(sorted({n for t in trees for x in t.all_features() for n in x}))}
    model = Model(names, np.zeros((len(names), 3)), np.zeros((3, 3)))
    wanted = np.eye(3)[states]
    first = np.cumsum([0, *(len(t.parents) for t in trees)])[:-1]
    parent = np.concatenate([np.array(t.parents) + f for t, f in zip(trees, first)])
    child = np.setdiff1d(np.arange(len(states)), first)
    pairs = np.zeros((3, 3))
    np.add.at(pairs, (states[parent[child]], states[child]), 1)
    values, moments = [model.weights, model.pairs], [[0.0, 0.0], [0.0, 0.0]]
    for step in range(1, steps + 1):
        chances, expected, _, (element, feature) = model.marginals(trees)
        slope = np.zeros_like(model.weights)
        np.add.at(slope, feature, (wanted - chances)[element])
        for value, s, m in zip(values, (slope - 0.3 * model.weights, pairs - expected - 0.3 * model.pairs), moments):
            m[0] = 0.9 * m[0] + 0.1 * s
            m[1] = 0.99 * m[1] + 0.01 * s * s
            value += rate * (m[0] / (1 - 0.9**step)) / (np.sqrt(m[1] / (1 - 0.99**step)) + 1e-6)
    return model


def main_text(spark: SparkSession, html: Column, model: Model) -> Column:
    """The article of a page: its blocks in order, white space made single, joined by empty lines.

    Null and empty pages, and pages without an article, give an empty text."""
    shared = spark.sparkContext.broadcast(model)

    @arrow_udf("string")
    def extracted(pages: pa.Array) -> pa.Array:
        values = [x or "" for x in pages.to_pylist()]
        return pa.array([text for i in range(0, len(values), 200) for text in shared.value.texts(values[i : i + 200])], pa.string())

    return extracted(html)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read(spark, data_dir, "pages")
    text = main_text(spark, F.col("html"), train(labelled_pages()))
    return pages.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("bigint"))
