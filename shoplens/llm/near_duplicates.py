"""Near-duplicate texts: an exact Jaccard join of word shingles.

Two texts are linked when their sets of five-word shingles have a similarity of
at least 0.8. Equal sets are one set from the start. A set can only have a partner
if at least four fifths of its shingles occur in other sets too, so most texts are
ruled out by counting: first on the shingles with small hashes, then on all shingles
of those that remain.

What is left falls into clusters that share one of their rarest shingles. Each
cluster is joined with itself through a prefix tree: sets are stored with their
shingles in one global order, a query walks down the tree adding up overlaps that
stored sets have in common, and leaves a branch when what remains below can't reach
the threshold any more. Large clusters are cut into blocks by set size, and only
blocks whose sizes are close enough meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.corpus import documents, sent_if_small, slices
from shoplens.operators.components import components
from shoplens.session import stored

SHINGLE = 5
#: Shingles with a hash below this are compared first: three tenths of all.
LOW = int(-(1 << 63) + 0.3 * (1 << 64))
#: Shingles in one block of a cluster.
BLOCK = 2_000_000
#: Different words that a worker remembers.
MEMORY = 1 << 17

_WORDS: dict[bytes, int] = {}


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _word(word: bytes) -> int:
    if len(_WORDS) >= MEMORY:
        _WORDS.clear()
    value = _WORDS[word] = xxhash.xxh3_64_intdigest(word)
    return value


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's shingles, with A to Z lowered.
    A text of fewer than five words is one shingle; one without words has none."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.zeros(0, np.int64)
    known = _WORDS.get
    codes = np.array([known(w) or _word(w) for w in words], np.uint64)
    size = min(SHINGLE, len(codes))
    sums = np.full(len(codes) - size + 1, size, np.uint64)
    for k in range(size):
        sums = _mixed(sums * np.uint64(0x9E3779B97F4A7C15) + codes[k:len(codes) - size + 1 + k])
    return np.unique(sums.view(np.int64))


def _set_id(s: np.ndarray) -> bytes | None:
    """128 bits that tell sets apart; none for the empty set."""
    bits = s.view(np.uint64)
    return np.array([bits.sum(), _mixed(bits).sum()], np.uint64).tobytes() if len(s) else None


def _misses(n: Column) -> Column:
    """How many of n shingles may be missing in a partner's set."""
    return F.floor(n / 5).cast("int")


def shingle_sets(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, set_id, low): equal sets have equal 128-bit ids, and
    ``low`` holds the shingles with small hashes. The id is null for an empty set.
    A task gives ``low`` for the first of equal sets only."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[bytes | None] = {None}
        for batch in slices(batches):
            sizes, ids, low = [], [], []
            for text in batch.column("text").to_pylist():
                s = shingles(text)
                sizes.append(len(s))
                ids.append(_set_id(s))
                low.append(None if ids[-1] in seen else s[:np.searchsorted(s, LOW)])
                seen.add(ids[-1])
            given = [x for x in low if x is not None]
            ends = np.cumsum([0, *(0 if x is None else len(x) for x in low)], dtype=np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(sizes, pa.int32()), pa.array(ids, pa.binary()),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int64), *given])),
                                         mask=pa.array([x is None for x in low], pa.bool_()))],
                ["doc_id", "n_shingles", "set_id", "low"])

    schema = T.StructType([docs.schema["doc_id"], T.StructField("n_shingles", T.IntegerType()),
                           T.StructField("set_id", T.BinaryType()), T.StructField("low", T.ArrayType(T.LongType()))])
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def _full_sets(docs: DataFrame) -> DataFrame:
    """(set_id, n, shingles) with all shingles, for the rows of (set_id, text)
    whose text has that set; ids that stand for several texts bring others too."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            wanted = batch.column("set_id").to_pylist()
            sets = [shingles(t) for t in batch.column("text").to_pylist()]
            fits = [_set_id(s) == w for s, w in zip(sets, wanted)]
            sets = [s for s, fit in zip(sets, fits) if fit]
            ends = np.cumsum([0, *map(len, sets)], dtype=np.int32)
            yield pa.RecordBatch.from_arrays([
                pa.array([w for w, fit in zip(wanted, fits) if fit], pa.binary()), pa.array([len(s) for s in sets], pa.int32()),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int64), *sets])))],
                ["set_id", "n", "shingles"])

    return docs.select("set_id", "text").mapInArrow(run, "set_id binary, n int, shingles array<long>")


class PrefixTree:
    """Sets of ranks in ascending order, with common starts stored once.

    A node covers sets ``[low, high)`` of the sorted list and the ranks
    ``[start, end)`` that they have in common there."""

    def __init__(self, sets: list[np.ndarray]):
        self.order = sorted(range(len(sets)), key=lambda i: sets[i].astype(">u4").tobytes())
        self.sets = [sets[i] for i in self.order]
        self.sizes = np.array([len(s) for s in self.sets])
        same = [0]
        for x, y in zip(self.sets, self.sets[1:]):
            n = min(len(x), len(y))
            differ = np.flatnonzero(x[:n] != y[:n])
            same.append(int(differ[0]) if len(differ) else n)
        self.same = np.array(same)

    def node(self, low: int, high: int, start: int) -> tuple[int, list[tuple[int, int]]]:
        """Where the common part ends, and the branches behind it."""
        if high - low == 1:
            return len(self.sets[low]), []
        inner = self.same[low + 1:high]
        end = int(inner.min())
        cuts = [low, *(np.flatnonzero(inner == end) + low + 1).tolist(), high]
        return end, list(zip(cuts, cuts[1:]))

    def compile(self) -> None:
        """Lay out all nodes: (ranks, rest below, least and greatest set size, branches, set)."""
        self.nodes: list[list] = []
        todo = [(0, len(self.sets), 0, -1)]
        while todo:
            low, high, start, parent = todo.pop()
            end, branches = self.node(low, high, start)
            sizes = self.sizes[low:high]
            if parent >= 0:
                self.nodes[parent][4].append(len(self.nodes))
            self.nodes.append([self.sets[low][start:end], int(sizes.max()) - end, int(sizes.min()), int(sizes.max()), [],
                               low if high - low == 1 else -1])
            todo += [(a, b, end, len(self.nodes) - 1) for a, b in branches]


def links(sets: list[np.ndarray], first: int) -> list[tuple[int, int]]:
    """Pairs of similar sets that connect the same sets as all such pairs do.

    Ranks must be numbered from 0. With ``first`` below the number of sets, only
    pairs of one set before and one from that position on are sought."""
    n_ranks = 1 + max((int(s[-1]) for s in sets if len(s)), default=0)
    apart = first < len(sets)
    stored_at = first if apart else 0
    tree = PrefixTree(sets[stored_at:])
    tree.compile()
    has, root, found = np.zeros(n_ranks, bool), list(range(len(sets))), []

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for q in range(first if apart else len(sets)):
        mine = sets[q]
        n = len(mine)
        has[mine] = True
        todo = [(0, 0)] if tree.nodes else []
        while todo:
            at, overlap = todo.pop()
            ranks, rest, least, most, branches, leaf = tree.nodes[at]
            if 5 * most < 4 * n or 4 * least > 5 * n:
                continue
            overlap += int(np.count_nonzero(has[ranks]))
            # similar: 9 * overlap >= 4 * (n + m), for the smallest m below
            if 9 * min(overlap + rest, n) < 4 * (n + least):
                continue
            if leaf >= 0:
                other = stored_at + tree.order[leaf]
                if other != q and 9 * overlap >= 4 * (n + len(sets[other])) and top(other) != top(q):
                    root[top(other)] = top(q)
                    found.append((q, other))
            else:
                todo += [(b, overlap) for b in branches]
        has[mine] = False
    return found


def _joined(group: pd.DataFrame) -> pd.DataFrame:
    """Link the sets of one pair of blocks (or of one block with itself)."""
    group = group.sort_values(["side", "set"])
    values, ranks, counts = np.unique(np.concatenate(group["shingles"].to_list()), return_inverse=True, return_counts=True)
    order = np.empty(len(values), np.int64)
    order[np.argsort(-counts, kind="stable")] = np.arange(len(values))  # common shingles first: they are shared
    ends = np.cumsum(group["n"].to_numpy())[:-1]
    sets = [np.sort(s) for s in np.split(order[ranks], ends)]
    ids = group["set"].to_list()
    second = int((group["side"] == 0).sum())
    return pd.DataFrame([(ids[a], ids[b]) for a, b in links(sets, second)], columns=["a", "b"])


def similar_sets(sets: DataFrame) -> DataFrame:
    """(a, b): links between different sets (by ``set``) that connect all similar ones."""
    postings = sets.select("set", F.explode("shingles").alias("shingle"))
    shared = postings.withColumn("sets", F.count(F.lit(1)).over(Window.partitionBy("shingle"))).where("sets > 1")
    # A partner has all but n/5 of the shingles, so it has one of the n/5 + 1 rarest.
    rarest = F.row_number().over(Window.partitionBy("set").orderBy("sets", "shingle"))
    own = F.count(F.lit(1)).over(Window.partitionBy("set"))
    sizes = sets.select("set", "n")
    keys = stored(shared.withColumns({"rank": rarest, "shared": own}).join(sizes, "set")
                  .where(F.col("rank") <= _misses(F.col("n")) + 1 - (F.col("n") - F.col("shared")))
                  .select("set", "shingle"))
    least = keys.groupBy("shingle").agg(F.min("set").alias("least"))
    clusters = components(keys.join(least, "shingle").select("set", "least"))

    members = sizes.join(clusters, F.col("set") == F.col("node")).drop("node")
    before = F.sum("n").over(Window.partitionBy("component").orderBy("n", "set")) - F.col("n")
    placed = stored(members.withColumn("block", F.floor(before / BLOCK).cast("int")))
    blocks = placed.groupBy("component", "block").agg(
        F.min("n").alias("least"), F.max("n").alias("most"), F.count(F.lit(1)).alias("size"))
    x, y = blocks.alias("x"), blocks.alias("y")
    pairs = x.join(y, (F.col("x.component") == F.col("y.component")) & (F.col("x.block") <= F.col("y.block"))
                   & (F.col("x.most") * 5 >= F.col("y.least") * 4)).where(
        (F.col("x.block") < F.col("y.block")) | (F.col("x.size") > 1))
    sides = F.array_distinct(F.array(
        F.struct(F.lit(0).alias("side"), F.col("x.block").alias("block")),
        F.struct((F.col("x.block") < F.col("y.block")).cast("int").alias("side"), F.col("y.block").alias("block"))))
    meetings = (pairs.select("x.component", F.col("x.block").alias("i"), F.col("y.block").alias("j"),
                             F.explode(sides).alias("m"))
                .select("component", "i", "j", "m.side", "m.block"))
    return (placed.drop("n").join(meetings, ["component", "block"]).join(sets, "set")
            .select("component", "i", "j", "side", "set", "n", "shingles")
            .groupBy("component", "i", "j").applyInPandas(_joined, "a long, b long"))


def _promising(own: DataFrame) -> DataFrame:
    """(set_id, _id) of the sets that share enough of their low shingles with
    other sets to have a partner, and a document that has the set."""
    given = own.where(F.col("low").isNotNull()).withColumn("set", F.xxhash64("set_id"))
    same = Window.partitionBy("shingle")
    shared = (given.select("set", F.explode("low").alias("shingle"))
              .withColumn("others", F.min("set").over(same) != F.max("set").over(same)).where("others")
              .groupBy("set").agg(F.count(F.lit(1)).alias("shared")))
    # Several tasks may have given the same set; then all its shingles count as often.
    return (given.groupBy("set", "set_id").agg(F.first("n_shingles").alias("n"), F.first(F.size("low")).alias("n_low"),
                                               F.count(F.lit(1)).alias("times"), F.min("doc_id").alias("_id"))
            .join(shared, "set", "left")
            .where(F.coalesce("shared", F.lit(0)) >= F.col("times") * (F.col("n_low") - _misses(F.col("n"))))
            .select("set_id", "_id"))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id, the least id
    that links lead to.

    Null and empty texts have no shingles and stay alone. Texts of repeated rows
    have one set; rows without an id join a group but don't name it."""
    own = stored(shingle_sets(docs))
    chosen = sent_if_small(_promising(own))
    texts = (docs.select("doc_id", "text").join(chosen, F.col("doc_id").eqNullSafe(F.col("_id")))
             .select("set_id", "text").distinct())
    sets = stored(_full_sets(texts).withColumn("set", F.monotonically_increasing_id()))
    groups = components(similar_sets(sets)).join(sets.select("set", F.col("set_id").alias("_set")), F.col("node") == F.col("set"))
    named = own.select("doc_id", "n_shingles", "set_id").join(groups, F.col("set_id") == F.col("_set"), "left").select(
        "doc_id", "n_shingles", F.coalesce(F.col("component").cast("string").cast("binary"), "set_id").alias("group"))
    named = stored(named)
    least = named.where(F.col("group").isNotNull()).groupBy("group").agg(F.min("doc_id").alias("least"))
    return named.join(least, "group", "left").select(
        "doc_id", F.col("n_shingles").cast("long").alias("n_shingles"), F.coalesce("least", "doc_id").alias("component_id"))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The documents without near duplicates: one row of each group stays, that with
    the least id. Rows without an id come last; of rows that share one, any stays."""
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()))
    groups = stored(near_duplicate_groups(rows.select(F.col("_row").alias("doc_id"), "text"))
                    .select(F.col("doc_id").alias("_member"), F.col("component_id").alias("_group")))
    # Groups are named by their least row, so those of several rows have others.
    several = groups.where("_member != _group").select("_group").distinct()
    members = stored(groups.join(several, "_group").join(rows.select("_row", "doc_id"), F.col("_member") == F.col("_row"))
                     .select("_group", F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row").alias("_own")))
    first = members.groupBy("_group").agg(F.min("_own").alias("_first"))
    extra = sent_if_small(members.join(first, "_group").where("_own._row != _first._row")
                          .select(F.col("_own._row").alias("_extra")))
    return rows.join(extra, F.col("_row") == F.col("_extra"), "left_anti").drop("_row")


def duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicate_groups(documents(spark, base))
