"""Remove passages that already stand in an earlier document.

A byte goes when a string of ``SPAN`` bytes that covers it also starts in a document
with a smaller id. Sorting all suffixes of a corpus together would move every text
many times, so anchors narrow the search first: in every ``SPAN`` bytes, the piece of
``PIECE`` bytes with the least hash is an anchor, and equal strings have equal anchors.
Only the surroundings of anchors that occur in several documents are compared.

They meet by anchor, and a suffix array of the different surroundings tells which
strings are equal: suffixes smaller than their successors are sorted directly, the
others follow from them in one scan over the buckets of first bytes, and the common
prefixes of neighbours show the repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.corpus import documents, sent_if_small, slices
from shoplens.session import stored

SPAN, PIECE = 50, 24
#: Pieces among which an anchor is chosen, and bytes around it that may matter.
_CHOICE = SPAN - PIECE + 1
_AROUND = 2 * SPAN - PIECE
#: Stands before and after a text; no UTF-8 text has it.
_OUTSIDE = b"\xfe"
#: Stands for a missing id and for strings that are in no document.
_NEVER = (1 << 63) - 1
#: Bytes hashed at once.
CHUNK = 2 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _words(flat: np.ndarray) -> np.ndarray:
    """The eight bytes from each position as a number; the end is padded."""
    x = np.append(flat, np.zeros(8, np.uint8)).astype(np.uint64)
    for step in (1, 2, 4):
        x = x[:-step] | x[step:] << np.uint64(8 * step)
    return x[:len(flat)]


def _sliding(values: np.ndarray, width: int, best) -> np.ndarray:
    size = 1
    while 2 * size <= width:
        values, size = best(values[:-size], values[size:]), 2 * size
    return best(values[:len(values) - (width - size)], values[width - size:])


def anchors(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, position, hash) of the anchors of all texts."""
    sizes = np.array([len(t) for t in texts], np.int64)
    ends = np.cumsum(sizes)
    flat = np.frombuffer(b"".join(texts), np.uint8)
    none = np.zeros(0, np.int64)
    if len(flat) < SPAN:
        return none, none, none
    word = _words(flat)
    n = len(flat) - PIECE + 1
    hashes = np.zeros(n, np.uint64)
    for at in (*range(0, PIECE - 8, 8), PIECE - 8):
        hashes = (hashes ^ word[at:at + n]) * _ODD
        hashes ^= hashes >> np.uint64(32)
    least = _sliding(hashes, _CHOICE, np.minimum)
    edge = np.zeros(_CHOICE - 1, np.uint64)
    at = np.flatnonzero(_sliding(np.concatenate([edge, least, edge]), _CHOICE, np.maximum) == hashes)
    text = np.searchsorted(ends, at, "right")
    inside = at + PIECE <= ends[text]  # strings over two texts only add anchors
    at, text = at[inside], text[inside]
    return text, at - (ends - sizes)[text], hashes[at].view(np.int64)


def _chunks(texts: list[bytes]) -> Iterator[tuple[int, list[bytes]]]:
    first, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= CHUNK or i == len(texts) - 1:
            yield first, texts[first:i + 1]
            first, size = i + 1, 0


def suffix_order(text: np.ndarray, depth: int = SPAN) -> np.ndarray:
    """Positions in the order of their suffixes, exact for the first ``depth`` bytes.
    The text must not hold the byte 0."""
    n = len(text)
    turns = np.append(np.flatnonzero(text[:-1] != text[1:]), n - 1)
    turn = turns[np.searchsorted(turns, np.arange(n))]
    rising = np.append(text, 0)[turn] < np.append(text, 0)[turn + 1]
    direct = np.flatnonzero(rising)
    padded = np.append(text, np.zeros(depth + 8, np.uint8))
    keys = np.lib.stride_tricks.sliding_window_view(padded, depth + 6)[direct]
    direct = direct[np.argsort(np.ascontiguousarray(keys).view(f"S{depth + 6}").ravel(), kind="stable")]
    bounds = np.searchsorted(text[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[text[-1]].append(np.array([n - 1]))
    order = []
    for c in range(1, 256):
        new = np.concatenate([np.zeros(0, np.int64), *waiting[c]])
        bucket = [new]
        while len(new):  # runs of one byte
            new = new[new > 0] - 1
            new = new[(text[new] == c) & ~rising[new]]
            bucket.append(new)
        whole = np.concatenate([*bucket, direct[bounds[c]:bounds[c + 1]]])
        order.append(whole)
        before = whole[whole > 0] - 1
        before = before[text[before] > c]
        first = text[before]
        before = before[np.argsort(first, kind="stable")]
        cuts = np.searchsorted(np.sort(first), np.arange(257))
        for b in np.unique(first).tolist():
            waiting[b].append(before[cuts[b]:cuts[b + 1]])
    return np.concatenate(order)


def first_documents(pieces: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """For surroundings (rows of bytes, _OUTSIDE beyond a text) and the least document of
    each: the least document in which each SPAN-byte string of a row starts."""
    rows, width = pieces.shape
    starts = width - SPAN + 1
    flat = np.where(pieces > 0, pieces, 255).ravel()  # no text has 255
    least = np.repeat(owners[:, None], starts, 1)
    order = suffix_order(flat)
    row, offset = np.divmod(order, width)
    order = order[offset < starts]
    word = _words(flat)
    same = np.ones(len(order) - 1, bool)
    for k in (*range(0, SPAN - 8, 8), SPAN - 8):
        w = word[order + k]
        same &= w[1:] == w[:-1]
    heads = np.append(0, np.flatnonzero(~same) + 1)
    row, offset = np.divmod(order, width)
    found = np.minimum.reduceat(owners[row], heads)
    least[row, offset] = np.repeat(found, np.diff(np.append(heads, len(order))))
    return least


def _packed(docs: DataFrame) -> DataFrame:
    """(key, id, packed): texts compressed for the way to other tasks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdCompressor(level=3)
        for batch in slices(batches):
            texts = [press.compress(t.encode("utf-8", "replace")) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("id"), pa.array(texts, pa.binary())],
                                             ["key", "id", "packed"])
    return docs.mapInArrow(run, "key long, id long, packed binary")


def _anchor_rows(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            keys = batch.column("key").to_numpy()
            for first, texts in _chunks([t.encode("utf-8", "replace") for t in batch.column("text").to_pylist()]):
                text, _, hashes = anchors(texts)
                yield pa.RecordBatch.from_arrays([pa.array(keys[first + text]), pa.array(hashes)], ["key", "anchor"])
    return docs.select("key", "text").mapInArrow(run, "key long, anchor long")


def _surroundings(texts: DataFrame) -> DataFrame:
    """The bytes around each shared anchor: (anchor, key, id, start, around)."""
    names = ["anchor", "key", "id", "start", "around"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor()
        for batch in slices(batches):
            keys, ids = batch.column("key").to_numpy(), batch.column("id").to_numpy()
            shared = batch.column("anchors")
            for first, own in _chunks([unpack.decompress(p) for p in batch.column("packed").to_pylist()]):
                text, at, hashes = anchors(own)
                cuts = np.searchsorted(text, np.arange(len(own) + 1))
                for i, body in enumerate(own):
                    h, p = hashes[cuts[i]:cuts[i + 1]], at[cuts[i]:cuts[i + 1]]
                    chosen = np.isin(h, shared[first + i].values.to_numpy())
                    h, p = h[chosen], p[chosen] - (SPAN - PIECE)
                    if not len(h):
                        continue
                    padded = np.frombuffer(_OUTSIDE * SPAN + body + _OUTSIDE * SPAN, np.uint8)
                    near = np.lib.stride_tricks.sliding_window_view(padded, _AROUND)[p + SPAN]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(h), pa.array(np.full(len(h), keys[first + i])), pa.array(np.full(len(h), ids[first + i])),
                        pa.array(p), pa.array(np.ascontiguousarray(near).view(f"V{_AROUND}").ravel().tolist(), pa.binary())],
                        names)
    return texts.mapInArrow(run, "anchor long, key long, id long, start long, around binary")


def _repeats(groups: DataFrame) -> DataFrame:
    """From the different surroundings (``forms``) of each anchor: (form, low, high,
    first), where ``first`` is the least document in which the strings that start at
    ``low`` to ``high`` of the surroundings start, too."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.diff(np.asarray(batch.column("forms").offsets))
            forms = batch.column("forms").flatten()
            owners, names = (forms.field(c).to_numpy() for c in ("first", "form"))
            pieces = np.frombuffer(b"".join(forms.field("around").to_pylist()), np.uint8).reshape(-1, _AROUND)
            least = np.repeat(owners[:, None], _AROUND - SPAN + 1, 1)
            several = np.repeat(sizes > 1, sizes)
            if several.any():
                least[several] = first_documents(pieces[several], owners[several])
            edges = np.flatnonzero((pieces == _OUTSIDE[0]).any(1))  # strings over a text's end are none
            over = np.lib.stride_tricks.sliding_window_view(pieces[edges] == _OUTSIDE[0], SPAN, 1).any(2)
            least[edges] = np.where(over, _NEVER, least[edges])
            change = np.ones(least.shape, bool)
            change[:, 1:] = least[:, 1:] != least[:, :-1]
            row, low = np.nonzero(change)
            high = np.append(low[1:] - 1, least.shape[1] - 1)
            high[np.append(row[1:] != row[:-1], True)] = least.shape[1] - 1
            first = least[row, low]
            use = first < _NEVER
            yield pa.RecordBatch.from_arrays([pa.array(x[use]) for x in (names[row], low, high, first)],
                                             ["form", "low", "high", "first"])
    return groups.select("forms").mapInArrow(run, "form long, low long, high long, first long")


def _kept(texts: DataFrame) -> DataFrame:
    """Join runs of removable bytes, and digest what remains."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor()
        for batch in slices(batches):
            rows = []
            for key, packed, runs in zip(*(batch.column(c).to_pylist() for c in ("key", "packed", "runs"))):
                text, kept, at, spans = unpack.decompress(packed), [], 0, []
                for start, end in sorted((r["start"], r["end"]) for r in runs):
                    if spans and start <= spans[-1][1]:
                        spans[-1][1] = max(end, spans[-1][1])
                    else:
                        spans.append([start, end])
                for start, end in spans:
                    kept.append(text[at:start])
                    at = end
                rest = b"".join([*kept, text[at:]])
                rows.append((key, len(text) - len(rest), len(spans), hashlib.sha256(rest).hexdigest(), rest))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*rows) if rows else [[]] * 5, (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()))],
                ["_key", "removed", "spans", "sha256", "kept"])
    return texts.mapInArrow(run, "_key long, removed long, spans long, sha256 string, kept binary")


def _copies(own: DataFrame) -> DataFrame:
    """(_key, size) of texts that an earlier document repeats as a whole. They go
    first: whatever they share with others, the earlier document shares, too."""
    digests = stored(own.select("key", "id", F.octet_length("text").cast("long").alias("size"),
                                F.sha2("text", 256).alias("digest")))
    first = digests.groupBy(F.col("digest").alias("_digest")).agg(F.min("id").alias("first"))
    return (digests.join(first, F.col("digest") == F.col("_digest")).where("id > first")
                  .select(F.col("key").alias("_key"), "size").distinct())


def removed_repeats(docs: DataFrame) -> DataFrame:
    """(_key, removed, spans, sha256, kept) of the documents that lose bytes.

    ``_key`` is ``xxhash64(doc_id, text)``. Null texts are empty, rows without an id
    count as the last ones, and rows that share an id don't remove each other's text."""
    own = docs.select(F.xxhash64("doc_id", "text").alias("key"),
                      F.coalesce("doc_id", F.lit(_NEVER)).alias("id"), "text").where(F.octet_length("text") >= SPAN)
    copies = sent_if_small(_copies(own))
    own = own.join(copies.select("_key"), F.col("key") == F.col("_key"), "left_anti")
    same = Window.partitionBy("anchor")
    lists = (_anchor_rows(own).withColumn("several", F.min("key").over(same) != F.max("key").over(same))
             .where("several").groupBy(F.col("key").alias("_key")).agg(F.collect_set("anchor").alias("anchors")))
    near = stored(_surroundings(_packed(own).join(lists, F.col("key") == F.col("_key")).drop("_key"))
                  .withColumn("form", F.xxhash64("anchor", "around")))
    groups = (near.groupBy("anchor", "form", "around").agg(F.min("id").alias("first"))
              .groupBy("anchor").agg(F.collect_list(F.struct("form", "around", "first")).alias("forms")))
    repeats = stored(_repeats(groups).withColumnRenamed("form", "_form"))
    runs = (near.select("form", "key", "id", "start")
            .join(repeats, (F.col("form") == F.col("_form")) & (F.col("first") < F.col("id")))
            .groupBy(F.col("key").alias("_key")).agg(F.collect_set(F.struct(
                (F.col("start") + F.col("low")).alias("start"),
                (F.col("start") + F.col("high") + SPAN).alias("end"))).alias("runs")))
    whole = copies.select("_key", F.col("size").alias("removed"), F.lit(1).cast("long").alias("spans"),
                          F.sha2(F.lit(""), 256).alias("sha256"), F.lit(b"").alias("kept"))
    return _kept(_packed(own).join(runs, F.col("key") == F.col("_key")).drop("_key")).unionByName(whole)


def without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """What every document loses to earlier ones."""
    docs = documents(spark, base)
    text = F.coalesce("text", F.lit(""))
    lost = stored(removed_repeats(docs).drop("kept").dropDuplicates(["_key"]))
    return (docs.select("doc_id", F.xxhash64("doc_id", "text").alias("key"), F.octet_length(text).cast("long").alias("n_bytes"),
                        F.sha2(text, 256).alias("whole"))
            .join(lost, F.col("key") == F.col("_key"), "left")
            .select("doc_id", "n_bytes", F.coalesce("removed", F.lit(0)).cast("long").alias("n_removed"),
                    F.coalesce("spans", F.lit(0)).cast("long").alias("n_spans"),
                    F.coalesce("sha256", "whole").alias("kept_sha256")))
