"""Groups spelling variants: each rare word points to the frequent word that it most
likely stands for, one inserted, deleted or replaced letter away.

All words form tries, one for each word length and reading direction, kept as a
distributed table of edges. A frontier of states (word, position, node, edits) walks
down them, one join with the edge table for each level. A state starts where its word
is edited: the node of the letters before the edit, from which it takes an edge with
another letter (replacement) or none at all (deletion). The rest must then match
exactly. States that reach the end of a word with their one edit are neighbours.

* Edits in the second half of a word are found in the tries of forward words, others
  in those of reversed words. So each walk starts below half a word of equal letters,
  where few edges leave a node.
* The levels of a walk are 1, 2, 4, ... letters long: the rest of a word is walked by
  its length's binary digits, and even a word of a million letters takes 20 joins.
* A pair is found once, by deleting from the longer word or replacing a letter by a
  greater one, and then counted for both.

A node is named by a sum over its letters, modulo 2^64, to which an edge adds its own.
Equal prefixes so have equal names. Pairs found by chance are removed by comparing the words.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.corpus import slices
from shoplens.session import stored

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
#: Letters of words handled at a time by a task.
LETTERS = 500_000


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spreads small numbers over 64 bits."""
    values = values.astype(np.uint64) * np.uint64(BASE)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(27))


def _powers(n: int) -> np.ndarray:
    """BASE to the powers 0 to n."""
    factors = np.full(n + 1, BASE, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


class Positions:
    """The positions of some words, read in one direction, at which an edit can stand:
    those in the second half. All other arrays have one element per position."""

    def __init__(self, words: list[str], backward: bool):
        words = [w[::-1] for w in words] if backward else words
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        starts = np.cumsum(lengths) - lengths
        word = np.repeat(np.arange(len(words)), lengths)
        at = np.arange(len(letters)) - starts[word]
        sums = np.cumsum(_mixed(letters) * _powers(int(lengths.max(initial=0)))[at], dtype=np.uint64)
        self.sums = np.concatenate([np.zeros(1, np.uint64), sums])
        #: The last node of each word.
        self.ends = self.sums[starts + lengths] - self.sums[starts] + _mixed(2 * lengths + backward)
        half = (lengths + 1) // 2 if backward else lengths // 2
        chosen = at >= half[word]
        self.index = np.flatnonzero(chosen)
        self.word, self.letter, self.length = word[chosen], letters[chosen].astype(np.int32), lengths[word[chosen]]
        self.left = self.length - at[chosen]
        self.prefix = self.sums[self.index] - self.sums[starts[self.word]]
        # In a run of equal letters, deleting any one gives the same word. The last one in
        # reading order stands for a forward run, the first one for a backward run.
        neighbour = letters[self.index - 1] if backward else np.append(letters, 0)[self.index + 1]
        self.ends_run = (neighbour != self.letter) | ((self.left == 1) & (not backward))
        self.backward = backward

    def node(self, shorter: int = 0) -> np.ndarray:
        """The node of the letters before the position, among words shorter by so many."""
        return self.prefix + _mixed(2 * (self.length - shorter) + self.backward)

    def step(self, skipped: np.ndarray | int, size: np.ndarray | int) -> np.ndarray:
        """What an edge over ``size`` letters adds, from ``skipped`` letters after the position on."""
        return self.sums[self.index + skipped + size] - self.sums[self.index + skipped]


def _rows(words: DataFrame, backward: bool, fields: list[str], made: Callable[[Positions], list[np.ndarray]]) -> DataFrame:
    """Rows of whole numbers made from the positions of all words; the first column holds
    the word's id."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 20_000):
            ids, texts = batch.column("id").to_numpy(), batch.column("word").to_pylist()
            ends = np.cumsum([len(t) for t in texts]) // LETTERS
            for part in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(ends)) + 1):
                word, *columns = made(Positions([texts[i] for i in part], backward))
                yield pa.RecordBatch.from_arrays([pa.array(ids[part][word]), *(pa.array(c.view(np.int64)) for c in columns)],
                                                 ["id", *fields])

    schema = T.StructType([T.StructField(f, T.LongType()) for f in ["id", *fields]])
    return words.select("id", "word").mapInArrow(run, schema)


def letter_edges(words: DataFrame, backward: bool) -> DataFrame:
    """(node, letter, child): the edges of one letter."""
    def made(p: Positions) -> list[np.ndarray]:
        return [p.word, p.node(), p.letter.astype(np.int64), p.node() + p.step(0, 1)]

    return _rows(words, backward, ["parent", "other", "child"], made).drop("id").repartition("parent").distinct()


def level_edges(words: DataFrame, backward: bool, level: int) -> DataFrame:
    """(node, step, child): the edges over 2^level letters that walks of such a level take."""
    def made(p: Positions) -> list[np.ndarray]:
        p_left = p.left & -p.left
        at = np.flatnonzero(p_left == 1 << level)
        node, step = p.node()[at], p.step(0, np.where(p_left == 1 << level, 1 << level, 0))[at]
        return [p.word[at], node, step, node + step]

    return _rows(words, backward, ["parent", "taken", "child"], made).drop("id").repartition("parent", "taken").distinct()


def frontier(words: DataFrame, backward: bool, levels: int, deleted: bool) -> DataFrame:
    """(id, node, letter, step0, step1, ...): all words at all their edits. A step is 0
    where the rest of the word has no level of that size."""
    names = [f"step{j}" for j in range(levels)]

    def made(p: Positions) -> list[np.ndarray]:
        kept = np.flatnonzero(p.ends_run) if deleted else np.arange(len(p.word))
        rest, steps = p.left - 1, []
        for j in range(levels):
            step = p.step(1 + (rest & (1 << j) - 1), rest & 1 << j)
            steps.append((step * np.uint64(INVERSE) if deleted else step)[kept])
        return [p.word[kept], p.node(int(deleted))[kept], p.letter.astype(np.int64)[kept], *steps]

    return _rows(words, backward, ["node", "letter", *names], made)


def walked(words: DataFrame, backward: bool, levels: int) -> DataFrame:
    """Ids of words and of those that they reach by an edit, in the tries of one direction."""
    replaced = frontier(words, backward, levels, deleted=False)
    replaced = (replaced.join(letter_edges(words, backward), (F.col("node") == F.col("parent")) & (F.col("other") > F.col("letter")))
                .withColumn("node", F.col("child")).select("id", "node", *replaced.columns[3:]))
    states = replaced.unionByName(frontier(words, backward, levels, deleted=True).drop("letter"))
    for level in range(levels):
        step = F.col(f"step{level}")
        states = (states.join(level_edges(words, backward, level), (F.col("node") == F.col("parent")) & (step == F.col("taken")), "left")
                  .where((step == 0) | F.col("child").isNotNull())
                  .withColumn("node", F.coalesce("child", "node"))
                  .drop("parent", "taken", "child", f"step{level}"))
    ends = _rows(words, backward, ["end"], lambda p: [np.arange(len(p.ends)), p.ends])
    return states.join(ends.withColumnRenamed("id", "near_id"), F.col("node") == F.col("end")).select("id", "near_id")


def neighbours(words: DataFrame, longest: int) -> DataFrame:
    """Pairs of words (columns ``id``, ``word``, ``n``) that differ by one edit, each in
    both orders: ``word``, ``near``, ``near_n``. ``longest`` is the greatest word length."""
    levels = max(1, ((longest + 1) // 2).bit_length())
    forward, backward = (stored(walked(words, direction, levels)) for direction in (False, True))
    own = words.select("id", "word", "n")
    near = own.select(F.col("id").alias("near_id"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    found = (forward.union(backward).join(own, "id").join(near, "near_id")
             .where(F.levenshtein("word", "near", 1) == 1))
    both = F.array(F.struct("word", "near", "near_n"),
                   F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return found.select(F.inline(both))


def word_counts(runs: DataFrame, run: str = "run", least_length: int = 7, least_count: int = 2) -> DataFrame:
    """Different words (``word``, ``n``) of enough letters and occurrences; nulls don't count."""
    return (runs.where(F.length(run) >= least_length).groupBy(F.col(run).alias("word"))
            .agg(F.count("*").alias("n")).where(F.col("n") >= least_count))


def spelling_groups(counts: DataFrame, ratio: int = 10) -> DataFrame:
    """For every word of ``counts`` (``word``, ``n``; each word once): ``n_near``, how
    many words are one edit away; ``form``, the most frequent of them (ties: the first in
    code-point order) if it occurs at least ``ratio`` times (2 or more) as often, with
    its ``form_n``; and ``root``, where following the forms ends, the word itself if it has none.

    Null and empty words are left out; other columns are not read."""
    words = stored(counts.where("word != ''").select(F.monotonically_increasing_id().alias("id"), "word", "n"))
    longest, most = words.agg(F.max(F.length("word")), F.max("n")).first()
    best = (neighbours(words, longest or 0).groupBy("word")
            .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")))
    is_form = -F.col("best.less") >= ratio * F.col("n")
    grouped = stored(words.drop("id").join(best, "word", "left")
                     .select("word", F.when(is_form, F.col("best.near")).alias("form"), "n",
                             F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, -F.col("best.less")).alias("form_n")))
    # A form occurs ratio times as often as its word, so no chain is longer than this.
    hops = int(math.log(max(most or 1, 2), ratio)) + 1
    roots = grouped.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(hops.bit_length()):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")))
    return (grouped.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
