"""Score texts by context-tree weighting over bytes.

A byte is eight binary decisions. In every context (the bytes before it) each
decision has a Krichevsky-Trofimov estimate, and the estimates of all context
lengths are mixed by how well they predicted the training texts: a node's weight
is that of its own estimate against the product of its children. A decision that
a context never saw takes the chances of the next shorter one.

Every context of the training texts counts, however rare. Runs of bytes are dealt
out by the last two bytes of their context, so a part of the cluster's work holds
whole subtrees; only contexts of at most one byte are joined on the driver. Texts
are dealt into buckets, which ask once for the cost of each different run.

Beside the model's score stands a word-count baseline. Frequent words are looked
up in the scoring task; the counts of the others come by a join.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema

from shoplens.llm.corpus import documents, remainder, slices
from shoplens.session import stored, stored_for_now

DEPTH = 6
#: Contexts of at least so many bytes are weighted in groups that share these bytes.
SHARED = 2
#: Runs weighted at once, unless a group has more.
RUNS = 300_000
#: Words in at least one of so many places are looked up without a join.
FREQUENT = 1 << 20
#: The end of a text, and what stands before its start; no UTF-8 text has it.
EDGE = b"\xff"
#: Bytes counted at once and looked up at once, which bounds a worker's memory, and
#: the size of a bucket of texts.
CHUNK, STEP, BUCKET = 6 << 20, 1 << 20, 24 << 20
#: Columns that scoring adds.
RESULTS = ("score", "n_tokens", "n_known", "train_tokens", "base_score")
#: Stands for a text's end among the words, none of which is empty.
END = ""


def _bytes(text: str | None) -> bytes:
    """UTF-8 with A to Z in lower case; a null text is empty."""
    return (text or "").encode("utf-8", "replace").lower()


def _chunks(texts: list[bytes], most: int = CHUNK) -> Iterator[list[bytes]]:
    """The texts in order, in groups of about ``most`` bytes; none is cut."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= most:
            yield group
            group, size = [], 0
    if group:
        yield group


def byte_runs(texts: list[bytes]) -> np.ndarray:
    """For every byte and end of the texts in order, the DEPTH bytes before it, the
    nearest highest, and the byte itself lowest."""
    edge = EDGE * DEPTH
    flat = np.frombuffer(b"\0" + edge + b"".join(t + edge for t in texts), np.uint8)
    eights = np.ndarray(len(flat) - 7, "<i8", flat, strides=(1,))  # the byte itself highest, one too many lowest
    ends = np.cumsum([len(t) + DEPTH for t in texts], dtype=np.int64) - DEPTH
    use = np.ones(len(eights), bool)
    use[(ends[:, None] + np.arange(1, DEPTH)).ravel()] = False
    return eights[use] & (1 << 56) - 256 | flat[7:][use]


def _heads(keys: np.ndarray) -> np.ndarray:
    """Where each different key of a sorted array begins."""
    return np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))


def _summed(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different keys of a sorted array and the sums of their counts."""
    heads = _heads(keys)
    return keys[heads], np.add.reduceat(n, heads)


def gram_counts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Different ``byte_runs`` and their counts."""
    grams = np.sort(byte_runs(texts))
    heads = _heads(grams)
    return grams[heads], np.diff(heads, append=len(grams))


def counted(docs: DataFrame) -> DataFrame:
    """(head, tails, times, word, n): counts of byte runs, in ``_blocks``, and of words.
    The other columns are null."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 4000):
            for chunk in _chunks([_bytes(t) for t in batch.column("text").to_pylist()]):
                yield pa.RecordBatch.from_arrays(_blocks(*gram_counts(chunk)), ["head", "tails", "times"])

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for grams, n in _groups(batches):
            yield pa.RecordBatch.from_arrays(_blocks(grams, n), ["head", "tails", "times"])

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 4000):
            found: Counter[bytes] = Counter()
            for text in batch.column("text").to_pylist():
                found.update(_bytes(text).split())
            found[END.encode()] = batch.num_rows
            yield pa.RecordBatch.from_arrays([
                pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())], ["word", "n"])

    texts, blocks = docs.select("text"), "head long, tails binary, times binary"
    numbers = texts.mapInArrow(words, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return (_dealt(texts.mapInArrow(runs, blocks)).mapInArrow(merged, blocks)
            .unionByName(numbers, allowMissingColumns=True))


def _log_gamma(x: np.ndarray) -> np.ndarray:
    shift = np.log(x * (x + 1) * (x + 2)) + np.log((x + 3) * (x + 4) * (x + 5))
    z = x + 6
    return (z - 0.5) * np.log(z) - z + 0.9189385332046727 + 1 / (12 * z) - 1 / (360 * z ** 3) - shift


def _block(n: np.ndarray) -> np.ndarray:
    """Log probability that the estimator gives to n[..., 0] zeros and n[..., 1] ones."""
    return (_log_gamma(n[..., 0] + 0.5) + _log_gamma(n[..., 1] + 0.5)
            - 1.1447298858494002 - _log_gamma(n.sum(-1) + 1.0))


def _zero(n: np.ndarray) -> np.ndarray:
    """Probability that the next bit is a zero."""
    return (n[..., 0] + 0.5) / (n.sum(-1) + 1.0)


def _mixed(own: np.ndarray, product: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log probability by a node's own estimate and its children, and the weight of the former."""
    both = np.logaddexp(own, product) - np.log(2)
    return both, np.exp(own - np.log(2) - both)


@dataclass
class Chances:
    """Of decisions: the part of a zero's chance that is settled, the weight left to
    longer contexts, and the chance where no longer context saw the decision."""

    sure: np.ndarray
    left: np.ndarray
    zero: np.ndarray

    def __getitem__(self, at) -> Chances:
        return Chances(self.sure[at], self.left[at], self.zero[at])

    def longer(self, n: np.ndarray, weight: np.ndarray) -> Chances:
        """Those of contexts one byte longer, with their counts and weights."""
        own = _zero(n)
        sure, left = self.sure + self.left * weight * own, self.left * (1 - weight)
        return Chances(sure, left, np.where(n.sum(-1) > 0, sure + left * own, self.zero))


@dataclass
class ContextTree:
    """The contexts of at most one byte. ``chances`` has a row for each last byte and a
    column for each decision (the bits before it, after a leading one); ``cost[last, byte]``
    is log10 of a byte's probability where no longer context saw it."""

    chances: Chances
    cost: np.ndarray

    def score(self, texts: list[bytes]) -> np.ndarray:
        """log10 probability of each text, its end included, by its last bytes alone."""
        grams = [byte_runs([t]) for t in texts]
        return np.array([self.cost[g >> 8 * DEPTH, g & 255].sum() for g in grams])


def _weighted(grams: np.ndarray, n: np.ndarray, bit: int) -> Iterator[tuple]:
    """For one of a byte's decisions and contexts from the longest to SHARED bytes: the
    decisions, their counts, log probabilities and weights, and each run's or child's place."""
    keys, below, mixed = grams, None, None
    for d in range(DEPTH, SHARED - 1, -1):
        if d < DEPTH:
            keys = keys >> 16 << 8 | keys & 255
            order = np.argsort(keys, kind="stable")
            keys, n = _summed(keys[order], n[order])
        nodes = keys >> 8 - bit
        first = np.append(True, nodes[1:] != nodes[:-1])
        place = np.cumsum(first) - 1
        nodes = nodes[first]
        split = np.bincount(place * 2 + (keys >> 7 - bit & 1), n, 2 * len(nodes)).reshape(-1, 2)
        own, weight = _block(split), np.ones(len(nodes))
        if below is None:
            mixed = own
        else:
            place = np.searchsorted(nodes, below >> 8 + bit << bit | below & (1 << bit) - 1)
            mixed, weight = _mixed(own, np.bincount(place, mixed, len(nodes)))
        yield nodes, split, mixed, weight, place
        below = nodes


def _decision(nodes: np.ndarray, bit: int) -> np.ndarray:
    """The place of decisions in contexts of SHARED bytes among those of their last byte."""
    return nodes >> 8 * (SHARED - 1) + bit << 8 | 1 << bit | nodes & (1 << bit) - 1


def run_costs(tree: ContextTree, grams: np.ndarray, n: np.ndarray) -> np.ndarray:
    """log10 of the probability of each run's last byte after the others. The runs are
    sorted and all that share the last SHARED bytes of context; n is 0 for those not learnt from."""
    cost = np.zeros(len(grams))
    for bit in range(8):
        levels = list(_weighted(grams, n, bit))
        chances = Chances(*(x.ravel() for x in (tree.chances.sure, tree.chances.left, tree.chances.zero)))
        places = [_decision(levels[-1][0], bit), *(level[4] for level in levels[:0:-1])]
        for (_, split, _, weight, _), place in zip(reversed(levels), places):
            chances = chances[place].longer(split, weight)
        zero = chances.zero[levels[0][4]]
        cost += np.log10(np.where(grams >> 7 - bit & 1, 1 - zero, zero))
    return cost


def _blocks(grams: np.ndarray, *columns: np.ndarray) -> list[pa.Array]:
    """Sorted runs as (head, tails): one row for all with the same upper three bytes, with the
    other four in a binary value, and the same cut of further columns of numbers."""
    heads = _heads(grams >> 32) if len(grams) else grams
    ends = np.append(heads, len(grams))
    return [pa.array(grams[heads] >> 32), *(
        pa.Array.from_buffers(pa.binary(), len(heads), [None, pa.py_buffer((ends * c.itemsize).astype(np.int32)),
                                                        pa.py_buffer(c)])
        for c in (grams.astype(np.uint32), *columns))]


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Different runs in order and their counts, from what ``_dealt`` gives, cut only where the
    last SHARED bytes of context change."""
    shift = 8 * (DEPTH + 1 - SHARED)
    held, size, wanted = [], 0, RUNS

    def merged() -> tuple[np.ndarray, np.ndarray]:
        grams, n = map(np.concatenate, zip(*held))
        order = np.argsort(grams, kind="stable")
        return _summed(grams[order], n[order])

    for batch in batches:
        tails, times = (batch.column(c).to_pylist() for c in ("tails", "times"))
        sizes = np.array([len(t) // 4 for t in tails], np.int64)
        heads = np.repeat(batch.column("head").to_numpy() << 32, sizes)
        held.append((heads | np.frombuffer(b"".join(tails), np.uint32),
                     np.frombuffer(b"".join(n or bytes(2 * len(t)) for t, n in zip(tails, times)), np.int64)))
        size += len(held[-1][0])
        if size >= wanted:
            grams, n = merged()
            cut = int(np.searchsorted(grams, grams[-1] >> shift << shift))
            if cut:
                yield grams[:cut], n[:cut]
            held, size = [(grams[cut:], n[cut:])], len(grams) - cut
            wanted = max(RUNS, 2 * size)
    if size:
        yield merged()


def _learnt(counts: DataFrame) -> DataFrame:
    """The runs of ``counted`` texts as (head, tails, times)."""
    return counts.where(F.col("head").isNotNull()).select("head", "tails", "times")


def _dealt(runs: DataFrame) -> DataFrame:
    """(head, tails, times) in order, with all runs that share the last SHARED bytes of context in
    one place. Runs without times count as 0."""
    return runs.repartition(F.shiftright("head", 8 * (3 - SHARED))).sortWithinPartitions("head")


def train(counts: DataFrame) -> ContextTree:
    """Weigh all contexts of ``counted`` training texts. One row for each decision after each
    last byte reaches the driver, at most 65,280."""
    names = ["decision", "zeros", "ones", "mixed"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for grams, n in _groups(batches):
            for bit in range(8):
                *_, (nodes, split, mixed, _, _) = _weighted(grams, n, bit)
                decisions, place = np.unique(_decision(nodes, bit), return_inverse=True)
                sums = [np.bincount(place, x) for x in (split[:, 0], split[:, 1], mixed)]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (decisions, *sums)], names)

    rows = stored(_dealt(_learnt(counts))
                  .mapInArrow(run, "decision long, zeros double, ones double, mixed double")
                  .groupBy("decision").agg(*[F.sum(c).alias(c) for c in names[1:]])).toArrow()
    sums = np.zeros((1 << 16, 3))
    sums[rows["decision"].to_numpy()] = np.stack([rows[c].to_numpy() for c in names[1:]], 1)
    sums = sums.reshape(256, 256, 3)
    split, whole = sums[..., :2], sums[..., :2].sum(0)
    mixed, weight = _mixed(_block(split), sums[..., 2])
    _, root = _mixed(_block(whole), mixed.sum(0))
    chances = Chances(np.zeros(256), np.ones(256), np.full(256, 0.5)).longer(whole, root).longer(split, weight)
    byte, cost = np.arange(256), np.zeros((256, 256))
    for bit in range(8):
        zero = chances.zero[:, 1 << bit | byte >> 8 - bit]
        cost += np.log10(np.where(byte >> 7 - bit & 1, 1 - zero, zero))
    return ContextTree(chances, cost)


def _unpacked(texts: pa.Table) -> list[bytes]:
    return [zlib.decompress(t) for t in texts["_text"].to_pylist()]


def _different(texts: list[bytes]) -> np.ndarray:
    grams = np.sort(np.concatenate([gram_counts(c)[0] for c in _chunks(texts)]), kind="stable")
    return grams[_heads(grams)]


def _with_scores(rows: DataFrame, counts: DataFrame) -> DataFrame:
    """Replace _text (compressed, as it is moved twice) and _size by score. Texts are dealt into
    buckets, each of which asks once for the costs of its different runs and gets them in the
    same order."""
    tree = rows.sparkSession.sparkContext.broadcast(train(counts))
    size = rows.agg(F.coalesce(F.sum("_size"), F.lit(0))).first()[0]
    rows = rows.drop("_size").withColumn("_bucket", F.pmod(F.xxhash64("_row"), F.lit(size // BUCKET + 1)))

    def asked(texts: pa.Table) -> pa.Table:
        blocks = _blocks(_different(_unpacked(texts)))
        return pa.table([pa.repeat(texts["_bucket"][0], len(blocks[0])), *blocks], ["_bucket", "head", "tails"])

    def costs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for grams, n in _groups(batches):
            found = run_costs(tree.value, grams, n).astype(np.float32)
            yield pa.RecordBatch.from_arrays(_blocks(grams, found), ["head", "tails", "costs"])

    def priced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = cost = None
        for batch in batches:
            buckets, heads, found = [], [], []
            for bucket, head, tails, costs in zip(*(c.to_pylist() for c in batch.columns)):
                if costs is not None:  # comes before the buckets that ask for it
                    known, cost = np.frombuffer(tails, np.uint32), np.frombuffer(costs, np.float32)
                else:
                    buckets.append(bucket)
                    heads.append(head)
                    found.append(cost[np.searchsorted(known, np.frombuffer(tails, np.uint32))].tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(buckets, pa.int64()), pa.array(heads, pa.int64()),
                                              pa.array(found, pa.binary())], ["_bucket", "head", "costs"])

    def score(texts: pa.Table, runs: pa.Table) -> pa.Table:
        data = _unpacked(texts)
        grams = _different(data)
        cost = np.frombuffer(b"".join(runs.sort_by("head")["costs"].to_pylist()), np.float32)
        places, found = pd.Index(grams), []  # hashed: most runs come many times, in no order
        for chunk in _chunks(data, STEP):
            logs = cost[places.get_indexer(byte_runs(chunk))]
            sizes = np.array([len(t) + 1 for t in chunk])
            found.append(np.add.reduceat(logs, np.cumsum(sizes) - sizes, dtype=np.float64))
        return texts.drop_columns(["_text", "_bucket"]).append_column("score", pa.array(np.concatenate(found)))

    # Questions and costs are large; their files go as soon as the answers are written.
    with stored_for_now(rows.select("_bucket", "_text").groupBy("_bucket")
                        .applyInArrow(asked, "_bucket long, head long, tails binary")) as wanted:
        runs = _learnt(counts).unionByName(wanted.select("head", "tails"), allowMissingColumns=True)
        with stored_for_now(_dealt(runs).mapInArrow(costs, "head long, tails binary, costs binary")) as known:
            answers = stored(known.select(F.lit(-1).cast("long").alias("_bucket"), "head", "tails", "costs")
                             .unionByName(wanted.withColumn("costs", F.lit(None).cast("binary")))
                             .repartition("head").sortWithinPartitions("head", "_bucket")
                             .mapInArrow(priced, "_bucket long, head long, costs binary"))
    schema = T.StructType([*(f for f in rows.schema if f.name not in ("_text", "_bucket")),
                           T.StructField("score", T.DoubleType())])
    return rows.groupBy("_bucket").cogroup(answers.groupBy("_bucket")).applyInArrow(score, schema)


def scored(docs: DataFrame, counts: DataFrame) -> DataFrame:
    """Add score, n_tokens, n_known, train_tokens and base_score to documents.

    ``counts`` are those of the training texts (see ``counted``). Null and empty
    texts are scored as their end alone; repeated rows are scored one by one; with
    no training texts every byte is equally likely. Columns of the documents that bear
    one of these names are replaced."""
    words = stored(counts.where(F.col("word").isNotNull()).select("word", "n"))
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    frequent = words.where(F.col("n") >= total / FREQUENT).toArrow()  # at most FREQUENT words
    sent = docs.sparkSession.sparkContext.broadcast(
        dict(zip(frequent["word"].to_pylist(), np.log10(frequent["n"].to_numpy() + 1.0).tolist())))
    kept = [c for c in docs.columns if c.lower() not in ("text", *RESULTS)]
    schema = pa.schema([("_text", pa.binary()), ("_size", pa.int64()), ("n_tokens", pa.int64()),
                        ("_n_found", pa.int64()), ("_found", pa.float64()), ("_rare", pa.list_(pa.binary()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sent.value
        for batch in slices(batches):
            texts = [_bytes(t) for t in batch.column("text").to_pylist()]
            rows = []
            for text in texts:
                tokens = [*text.split(), END.encode()]
                logs = list(map(known.get, tokens))
                rare = [w for w, x in zip(tokens, logs) if x is None]
                rows.append((zlib.compress(text, 1), len(text), len(tokens), len(tokens) - len(rare),
                             sum(filter(None, logs)), rare))
            columns = zip(*rows) if rows else [[]] * len(schema)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), *(pa.array(c, f.type) for c, f in zip(columns, schema))],
                [*kept, *schema.names])

    out = T.StructType([*(docs.schema[c] for c in kept), *from_arrow_schema(schema)])
    rows = stored(docs.mapInArrow(run, out).withColumn("_row", F.monotonically_increasing_id()))
    others = (rows.select("_row", F.explode("_rare").alias("word")).join(words, "word")
              .groupBy("_row").agg(F.count(F.lit(1)).alias("_n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("_rare_log")))
    return _with_scores(rows.drop("_rare"), counts).join(others, "_row", "left").select(
        *kept, "score", "n_tokens", (F.col("_n_found") + F.coalesce("_n_rare", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("_found") + F.coalesce("_rare_log", F.lit(0.0))
         - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"))


def text_scores(spark: SparkSession, base: str) -> DataFrame:
    """Score every document; a seventh of them is held out from learning."""
    docs = documents(spark, base)
    held_out = remainder(F.col("doc_id"), 7) == 2
    with stored_for_now(counted(docs.where(~held_out))) as counts:
        return (scored(docs.select("doc_id", held_out.alias("held_out"), "text"), counts)
                .select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"))
