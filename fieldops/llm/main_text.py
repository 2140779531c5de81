"""Main text of web pages by boosted trees over the features of their elements.

Each block-level element gets the log-odds of holding main text, from its tag,
attribute words, depth, subtree density and siblings.  The odds are those inside
a kept parent, and are multiplied from the top down, so no choice for an
element contradicts that for an ancestor.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldops.llm.boosting import Trees, fit_trees
from fieldops.llm.page_layouts import MARK, Layouts

TRAINING_PAGES = 900
BATCH_ELEMENTS = 50_000

# Markup: comments and declarations, or a tag with its slash, name and attributes.
_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+|[^>]*+)>", re.S)
_WORDS = re.compile(r"""\b(class|id|role|itemprop|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

# Elements whose inside is never text of the page.
_SILENT = frozenset("script style noscript template textarea select option button title head iframe object svg canvas".split())
_UNPARSED = frozenset("script style textarea title noscript iframe template svg".split())
_ENDS = {t: re.compile(rf"</{t}(?=[\s/>])[^>]*>?", re.I | re.A) for t in _UNPARSED}
_IN_SCRIPT = re.compile(r"<!--(?!-*>)|-->|<(/?)script(?=[\s/>])", re.I | re.A)
_EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
_BLOCKS = ("html body article main section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr td th caption "
           "blockquote pre figure figcaption nav aside header footer form fieldset address details summary center").split()
_TAG_NUMBER = {t: i for i, t in enumerate(_BLOCKS)}

# What an opening tag ends when it is still open, up to the nearest of the second set.
_CLOSES = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
           "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}


def after_unparsed(source: str, name: str, at: int) -> int:
    """Where the page goes on after an element whose inside, from ``at``, is not markup.

    A script may hold whole scripts inside ``<!--`` and ``-->``; their closing
    tags don't end it.  An element that is never closed takes the rest.
    """
    if name == "script":
        hidden = nested = False
        for m in _IN_SCRIPT.finditer(source, at):
            if m[1] is None:
                hidden = m[0] == "<!--"
                nested = nested and hidden
            elif not m[1]:
                nested = hidden
            elif nested:
                nested = False
            else:
                at = m.start()
                break
        else:
            return len(source)
    end = _ENDS[name].search(source, at)
    return end.end() if end else len(source)


class Page:
    """A page's block-level elements in order, and its blocks of text.

    Element 0 is the page itself.  ``blocks`` are (element, text) in page order.
    """

    def __init__(self, source: str) -> None:
        self.tag, self.parent, self.depth, self.words, self.aside = [-1], [-1], [0], [frozenset()], [False]
        self.chars, self.linked, self.blocks = [0], [0], []
        self._open: list[tuple[str, int]] = [("", 0)]
        self._text: list[str] = []
        self._links = self._silent = 0
        at = 0
        while m := _MARKUP.search(source, at):
            name = m[2].lower() if m[2] else ""
            if m.start() > at:
                self._add_text(source[at:m.start()])
            at = m.end()
            if not name:
                continue
            if m[1]:
                self._close(name)
            elif name in _UNPARSED:
                if not m[3].endswith("/"):
                    at = after_unparsed(source, name, at)
            elif name in _EMPTY:
                self._text.append(" ")
            else:
                self._start(name, m[3])
        if at < len(source):
            self._add_text(source[at:])
        self._end_block()

    def _add_text(self, text: str) -> None:
        if self._silent:
            return
        self._text.append(text)
        if self._links:
            self.linked[self._open[-1][1]] += len(text)

    def _end_block(self) -> None:
        if self._text:
            text = " ".join(html.unescape("".join(self._text)).split())
            self._text = []
            if text:
                element = self._open[-1][1]
                self.blocks.append((element, text))
                self.chars[element] += len(text)

    def _start(self, name: str, attributes: str) -> None:
        if name in _TAG_NUMBER:
            self._end_block()
            if self._open[-1][0] != "" and any(n == "p" for n, _ in self._open[-4:]):
                self._close_open({"p"}, {"td", "li", "div", "section", "article", "main", "aside", "blockquote"})
            if name in _CLOSES:
                self._close_open(*_CLOSES[name])
            found = [] if not attributes else [w for m in _WORDS.finditer(attributes)
                                               for w in re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", m[2] or m[3] or m[4] or "").lower())]
            parent = self._open[-1][1]
            self._open.append((name, len(self.tag)))
            self.tag.append(_TAG_NUMBER[name])
            self.parent.append(parent)
            self.depth.append(self.depth[parent] + 1)
            self.words.append(frozenset(found))
            self.aside.append(self.aside[parent] or MARK in attributes)
            self.chars.append(0)
            self.linked.append(0)
        else:
            self._links += name == "a"
            self._silent += name in _SILENT
            self._open.append((name, self._open[-1][1]))

    def _pop(self) -> None:
        name, _ = self._open[-1]
        if name in _TAG_NUMBER:
            self._end_block()
        self._links -= name == "a"
        self._silent -= name in _SILENT
        self._open.pop()

    def _close_open(self, names: set[str], within: set[str]) -> None:
        for i in range(len(self._open) - 1, 0, -1):
            if self._open[i][0] in names:
                while len(self._open) > i:
                    self._pop()
                return
            if self._open[i][0] in within:
                return

    def _close(self, name: str) -> None:
        if any(n == name for n, _ in self._open):
            while self._open[-1][0] != name:
                self._pop()
            self._pop()


def features(pages: list[Page], vocabulary: dict[str, int]) -> np.ndarray:
    """One row per element of all pages: density, place and siblings, tag, then
    a column for each attribute word the model knows."""
    sizes = np.array([len(p.tag) for p in pages])
    first = np.repeat(np.cumsum(sizes) - sizes, sizes)
    join = lambda name: np.concatenate([np.array(getattr(p, name)) for p in pages])
    tag, depth, own, linked = join("tag"), join("depth"), join("chars").astype(float), join("linked").astype(float)
    parent = np.maximum(join("parent"), 0) + first
    n = len(tag)
    text, links, below, longest = own.copy(), linked.copy(), np.ones(n), own.copy()
    for d in range(int(depth.max()), 0, -1):
        at = np.flatnonzero(depth == d)
        for total in (text, links, below):
            total += np.bincount(parent[at], total[at], n)
        np.maximum.at(longest, parent[at], longest[at])
    inner = depth > 0
    children = np.bincount(parent[inner], minlength=n)
    place = np.arange(n) - parent
    page_text = np.maximum(text[first], 1)
    seen = np.cumsum(own) - own
    columns = [np.log1p(text), links / np.maximum(text, 1), text / below, np.log1p(own), np.log1p(longest), text / page_text,
               text / np.maximum(text[parent], 1), (text[parent] - text) / np.maximum(children[parent] - 1, 1), depth,
               children, children[parent], place, (seen - seen[first]) / page_text, below, tag, tag[parent], links[parent] / np.maximum(text[parent], 1)]
    known = np.zeros((n, len(vocabulary)))
    row = 0
    for p in pages:
        for words in p.words:
            for w in words:
                if w in vocabulary:
                    known[row, vocabulary[w]] = 1
            row += 1
    tags = tag[:, None] == np.arange(len(_BLOCKS))
    return np.hstack([np.stack(columns, 1), tags, known])


@lru_cache(maxsize=1)
def trained(pages: int = TRAINING_PAGES) -> tuple[Trees, dict[str, int]]:
    """Trees and attribute words learnt from layouts whose main text is known.

    Only elements inside kept ones count: what becomes of an element matters
    where its parent is kept.
    """
    layouts = Layouts(seed=11)
    drawn = [Page(layouts.page()) for _ in range(pages)]
    vocabulary = {w: i for i, w in enumerate(sorted({w for p in drawn for words in p.words for w in words}))}
    wanted = ~np.concatenate([np.array(p.aside) for p in drawn])
    inside = np.concatenate([~np.array(p.aside)[np.maximum(p.parent, 0)] for p in drawn])
    return fit_trees(features(drawn, vocabulary)[inside], wanted[inside].astype(float)), vocabulary


def decode(page: Page, log_odds: np.ndarray) -> str:
    """Join the blocks of elements that are more likely kept than not.

    The model's odds hold inside a kept parent, so an element's probability is
    its own times its parent's: it can't be kept where an ancestor is not.
    """
    kept = (1 / (1 + np.exp(-log_odds))).tolist()
    kept[0] = 1.0
    for i in range(1, len(kept)):
        kept[i] *= kept[page.parent[i]]
    return "\n\n".join(text for element, text in page.blocks if kept[element] > 0.5)


def extract(sources: list[str | None], model: tuple[Trees, dict[str, int]]) -> list[str]:
    trees, vocabulary = model
    out, held, size = [], [], 0

    def flush() -> None:
        if held:
            scores = np.split(trees.log_odds(features(held, vocabulary)), np.cumsum([len(p.tag) for p in held])[:-1])
            out.extend(map(decode, held, scores))
            held.clear()

    for source in sources:
        held.append(Page(source or ""))
        size += len(held[-1].tag)
        if size >= BATCH_ELEMENTS:
            flush()
            size = 0
    flush()
    return out


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Main text of every page: ``row`` (a struct of its columns) and ``main_text``.

    Blocks are joined by an empty line; white space inside a block is one
    space.  Null, empty and textless pages give an empty string.
    """
    whole = pages.select(F.struct(*[F.col(f"`{c}`") for c in pages.columns]).alias("row"))
    model = pages.sparkSession.sparkContext.broadcast(trained())

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, 500):
                part = batch.slice(lo, 500)
                text = extract(part.column(1).to_pylist(), model.value)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(text, pa.string())], ["row", "main_text"])

    return whole.select("row", f"row.`{html_col}`").mapInArrow(extracted, whole.schema.add("main_text", "string"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of all pages."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    kept = pages.select("page_id", "url", F.col("html"))
    out = extract_main_text(kept)
    return out.select("row.page_id", "row.url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))
