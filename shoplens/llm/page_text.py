"""Main text of web pages by a conditional random field over their blocks.

A page is cut into leaf blocks: stretches of text without a block element inside. A
block is described by its ancestors' tags, classes and ids and by its text: length,
share of links, punctuation, telling words. A linear-chain conditional random field,
trained on labelled pages, weighs these signs together with the label of the block
before, and the best sequence of labels (Viterbi) tells the main text.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.corpus import slices
from shoplens.llm.page_layouts import labelled_page
from shoplens.sources.tables import read_table

#: Elements within a line of text; all others begin and end a block.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark math nobr q rp rt ruby s "
             "samp small span strike strong sub sup svg time tt u var wbr".split())
#: Elements that never hold content, and those whose text no reader sees.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = set("script style noscript template head title button select textarea iframe object".split())
#: Which open elements a new one ends, and where the search for them stops.
ENDS = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"})}
#: Elements whose content runs to their own end tag, whatever is in between.
RAW = {tag: re.compile(f"</{tag}(?=[\\s/>])", re.I) for tag in ("script", "style", "textarea", "title", "iframe", "noscript")}
TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)")
ATTRIBUTE = re.compile(r"""[\s/]*([^\s/>=][^\s/>=]*|=)(?:\s*=\s*(?:(["'])|([^\s>"'][^\s>]*)))?""")
NAMES = re.compile("[a-z]+")
TELLING = re.compile(r"(©|copyright|all rights reserved|cookies?\b|newsletter|advertisement|subscribe|repl(?:y|ies)\b|comments?\b)", re.I)


@dataclass
class Block:
    text: str
    signs: set[str]
    main: bool


@dataclass
class Element:
    tag: str
    signs: frozenset[str]
    unseen: bool
    main: bool


def _attributes(html: str, at: int) -> tuple[dict[str, str], int]:
    """The attributes of a tag from ``at`` on, and where the tag ends; -1 if it doesn't."""
    marks: dict[str, str] = {}
    while (end := html.find(">", at)) >= 0:
        found = ATTRIBUTE.match(html, at, end)
        if not found:
            return marks, end + 1
        at, value = found.end(), found[3]
        if found[2]:
            closed = html.find(found[2], at)
            if closed < 0:
                break
            value, at = html[at:closed], closed + 1
        marks.setdefault(found[1].lower(), unescape(value or ""))
    return marks, -1


class Blocks:
    """Collects the leaf blocks of a page. ``known`` limits the signs to those of a model."""

    def __init__(self, known: frozenset[str] | None = None):
        self.known, self.found = known, []
        self.open, self.counts = [Element("", frozenset(), False, False)], Counter()
        self.parts, self.linked, self.at = [], 0, None

    def read(self, html: str) -> list[Block]:
        """Goes through the page once. What is opened and never closed (a comment, a tag,
        a script) runs to the page's end, as in browsers."""
        at = 0
        while at >= 0 and (start := html.find("<", at)) >= 0:
            tag = TAG.match(html, start)
            if not tag and html[start + 1:start + 2] not in ("!", "?", "/"):
                self.text(html[at:start + 1])
                at = start + 1
                continue
            self.text(html[at:start])
            if not tag:
                mark = "-->" if html.startswith("<!--", start) else ">"
                end = html.find(mark, start + 2)
                at = end + len(mark) if end >= 0 else -1
                continue
            name = tag[2].lower()
            marks, at = _attributes(html, tag.end())
            if at < 0:
                break
            if tag[1]:
                self.end(name)
                continue
            self.start(name, marks)
            if name in RAW:
                end = RAW[name].search(html, at)
                at = end.start() if end else -1
        if at >= 0:
            self.text(html[at:])
        self.flush()
        return self.found

    def start(self, tag: str, marks: dict[str, str]) -> None:
        if tag not in INLINE:
            self.flush()
            if self.counts["p"]:
                self.close("p")
        elif tag == "br":
            self.parts.append(" ")
        ended, within = ENDS.get(tag, ((), ()))
        if any(self.counts[t] for t in ended):
            for element in reversed(self.open):
                if element.tag in ended:
                    self.close(element.tag)
                if element.tag in ended or element.tag in within:
                    break
        if tag in VOID:
            return
        top = self.open[-1]
        signs = {f"in {tag}"} if tag not in INLINE else set()
        for name in ("class", "id", "role"):
            signs.update(f"named {word}" for word in NAMES.findall(marks.get(name, "").lower()))
        hidden = "hidden" in marks or "display:none" in marks.get("style", "").replace(" ", "").lower()
        if self.known is not None:
            signs &= self.known
        self.open.append(Element(tag, top.signs if signs <= top.signs else top.signs | signs, top.unseen or hidden or tag in UNSEEN,
                                 "main" in marks or top.main and "rest" not in marks))
        self.counts[tag] += 1

    def close(self, tag: str) -> None:
        if self.counts[tag]:
            closed = ""
            while closed != tag:
                closed = self.open.pop().tag
                self.counts[closed] -= 1

    def end(self, tag: str) -> None:
        if tag not in INLINE:
            self.flush()
        self.close(tag)

    def text(self, raw: str) -> None:
        top = self.open[-1]
        if top.unseen or not raw:
            return
        if self.at is None and not raw.isspace():
            self.at = top
        self.parts.append(raw)
        if self.counts["a"]:
            self.linked += len(raw)

    def flush(self) -> None:
        """Ends the current block."""
        text = " ".join(unescape("".join(self.parts)).split())
        if text and self.at:
            self.found.append(Block(text, self.at.signs | self.text_signs(text), self.at.main))
        self.parts, self.linked, self.at = [], 0, None

    def text_signs(self, text: str) -> set[str]:
        size = text.count(" ") + 1
        signs = {f"words {min(size, 64).bit_length()}", f"links {4 * self.linked // (len(text) + 1)}",
                 "sentence" if text[-1] in ".!?:;\"'”»" else "no sentence", "any"}
        if size < 40:
            signs.update(f"says {word.lower()}" for word in TELLING.findall(text))
        return signs


def blocks(html: str | None, known: frozenset[str] | None = None) -> list[Block]:
    return Blocks(known).read(html or "")


@dataclass
class Field:
    """A trained model: how much each sign speaks for the main text, and how much each
    label (0: rest, 1: main) speaks for the next one."""

    weights: dict[str, float]
    follows: np.ndarray

    def labels(self, page: list[Block]) -> list[int]:
        """The best sequence of labels."""
        (stay, begin), (end, go_on) = self.follows.tolist()
        rest, main, came = 0.0, 0.0, []
        for n, block in enumerate(page):
            own = sum(map(self.weights.get, block.signs & self.weights.keys()))
            if n:
                came.append((rest + stay < main + end, rest + begin < main + go_on))
                rest, main = max(rest + stay, main + end), max(rest + begin, main + go_on)
            main += own
        label = int(main > rest)
        out = [label]
        for before in reversed(came):
            label = int(before[label])
            out.append(label)
        return out[::-1]


def trained(pages: list[list[Block]], rounds: int = 150, rate: float = 0.1, decay: float = 1e-3) -> Field:
    """Fits a field to labelled blocks by gradient steps on its likelihood. Pages are
    handled side by side, block after block; shorter ones are padded."""
    signs = sorted(set().union(*(b.signs for p in pages for b in p)))
    number = {s: i for i, s in enumerate(signs)}
    n_pages, longest = len(pages), max(map(len, pages))
    at = [(p * longest + t, number[s]) for p, page in enumerate(pages) for t, b in enumerate(page) for s in b.signs]
    block, sign = np.array(at).T
    real = np.array([[t < len(p) for t in range(longest)] for p in pages])
    truth = np.array([[t < len(p) and p[t].main for t in range(longest)] for p in pages], int)
    both = real[:, 1:]
    seen = np.zeros((2, 2))
    np.add.at(seen, (truth[:, :-1][both], truth[:, 1:][both]), 1)

    values = np.zeros(len(signs) + 4)
    mean, spread = np.zeros_like(values), np.zeros_like(values)
    for n in range(1, rounds + 1):
        follows = values[-4:].reshape(2, 2)
        own = np.zeros((n_pages, longest, 2))
        own[..., 1] = np.bincount(block, values[sign], n_pages * longest).reshape(n_pages, longest)
        forward, backward = own.copy(), np.zeros_like(own)
        for t in range(1, longest):
            step = np.logaddexp.reduce(forward[:, t - 1, :, None] + follows, axis=1)
            forward[:, t] += np.where(real[:, t, None], step, forward[:, t - 1])
        for t in range(longest - 2, -1, -1):
            step = np.logaddexp.reduce(follows + (own + backward)[:, t + 1, None, :], axis=2)
            backward[:, t] = np.where(real[:, t + 1, None], step, 0)
        total = np.logaddexp.reduce(forward[:, 0] + backward[:, 0], axis=1)[:, None, None]
        chance = np.exp(forward + backward - total)[..., 1]
        pairs = np.exp(forward[:, :-1, :, None] + follows + (own + backward)[:, 1:, None, :] - total[..., None])
        slope = np.concatenate([np.bincount(sign, (truth - chance).ravel()[block], len(signs)), (seen - pairs[both].sum(0)).ravel()])
        slope = slope / n_pages - decay * values
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
        values += rate * (mean / (1 - 0.9 ** n)) / (np.sqrt(spread / (1 - 0.99 ** n)) + 1e-8)
    return Field({s: float(v) for s, v in zip(signs, values)}, values[-4:].reshape(2, 2))


@cache
def standard_field(pages: int = 400, seed: int = 1) -> Field:
    """The field trained on so many of the labelled layouts' pages."""
    draw = random.Random(seed)
    return trained([blocks(labelled_page(draw)) for _ in range(pages)])


def main_text(html: str | None, field: Field, known: frozenset[str]) -> str:
    page = blocks(html, known)
    return " ".join(b.text for b, label in zip(page, field.labels(page)) if label) if page else ""


def with_main_text(pages: DataFrame, field: Field, html: str = "html", text: str = "text") -> DataFrame:
    """Replace the column ``html`` by its main ``text``: the blocks of the article in page
    order, joined by one space. Null and empty pages, and pages without a main text, give
    an empty one. Other columns stay; an older column named ``text`` is replaced."""
    kept = [c for c in pages.columns if c not in (html, text)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = frozenset(field.weights)
        for batch in slices(batches, 200):
            texts = pa.array([main_text(h, field, known) for h in batch.column(html).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), texts], [*kept, text])

    schema = T.StructType([pages.schema[c] for c in kept] + [T.StructField(text, T.StringType())])
    return pages.mapInArrow(run, schema)


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every page, and its number of characters."""
    pages = read_table(spark, base, "pages").select("page_id", "url", "html")
    return with_main_text(pages, standard_field()).withColumn("n_chars", F.length("text").cast("long"))
