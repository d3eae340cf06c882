"""Language identification with character models.

Every language has an interpolated Kneser-Ney model of letter sequences, kept as
sorted arrays of n-gram hashes with their log probabilities. A text gets the
language whose model needs the fewest nats per character. It is rejected when
even that model needs far more than it needs for texts of its own language.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.corpus import documents, remainder, slices

ORDER = 4
#: About this many characters per language are learned from, drawn by a hash in
#: pieces of at most PIECE; more would not change the models noticeably.
SAMPLE, PIECE = 2_000_000, 2_000
#: Nats per character above the language's own mean at which a text is
#: rejected, and how many standard errors come on top for short texts.
SLACK, ERRORS = 1.0, 4.0
#: Characters scored at once, which bounds a worker's memory.
CHUNK = 1_000_000
UNKNOWN = "und"


@functools.cache
def _letters() -> np.ndarray:
    """For every code point, the 16-bit code of its lower-case letter, or of a space."""
    codes = np.full(0x110000, 32, np.uint16)
    for c in range(0x110000):
        if (ch := chr(c)).isalpha():
            codes[c] = ord(ch.lower()[0]) & 0xFFFF
    return codes


def _codes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Letter codes of all texts, each behind ORDER - 1 spaces, and their ends.
    Runs of other characters become one space."""
    pad = " " * (ORDER - 1)
    points = np.frombuffer("".join(pad + t for t in texts).encode("utf-32-le", "replace"), np.uint32)
    codes = _letters()[points]
    ends = np.cumsum([len(t) + len(pad) for t in texts])
    keep = np.ones(len(codes), bool)
    keep[1:] = (codes[1:] != 32) | (codes[:-1] != 32)
    for k in range(len(pad)):  # the padding stays
        keep[ends[:-1] + k] = True
        keep[k] = True
    return codes[keep], np.cumsum(keep)[ends - 1]


def _grams(codes: np.ndarray, n: int) -> np.ndarray:
    """The n-gram that ends at each position from ORDER - 1 on, newest letter lowest."""
    grams = np.zeros(len(codes) - ORDER + 1, np.uint64)
    for k in range(n):
        grams |= codes[ORDER - 1 - k:len(codes) - k].astype(np.uint64) << np.uint64(16 * k)
    return grams


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


@dataclass
class LetterModel:
    """Per order n (from 1): sorted n-grams with the discounted part of their
    probability, and sorted contexts with the weight of the next lower order."""

    language: str
    grams: list[np.ndarray]
    shares: list[np.ndarray]
    contexts: list[np.ndarray]
    weights: list[np.ndarray]
    mean: float = 0.0
    spread: float = 1.0

    def log_probability(self, grams: np.ndarray) -> np.ndarray:
        """Of the newest letter of each ORDER-gram, given the others."""
        p = np.full(len(grams), 1 / 65536)
        for n in range(1, ORDER + 1):
            part = grams & np.uint64((1 << 16 * n) - 1)
            at, seen = _find(self.grams[n - 1], part)
            ctx, known = _find(self.contexts[n - 1], part >> np.uint64(16))
            p = np.where(known, np.where(seen, self.shares[n - 1][at], 0) + self.weights[n - 1][ctx] * p, p)
        return np.log(p)


def fit(language: str, texts: list[str]) -> LetterModel:
    """Fit on four of five texts; the rest tell how well own texts are predicted."""
    held = texts[::5] if len(texts) >= 10 else texts
    codes, ends = _codes([t for i, t in enumerate(texts) if i % 5] if len(texts) >= 10 else texts)
    top = _grams(codes, ORDER)
    starts = np.concatenate([[0], ends[:-1]])
    inside = np.ones(len(top), bool)
    for k in range(ORDER - 1):  # n-grams that end in a text's padding
        inside[starts[1:] - (ORDER - 1) + k] = False
    keys, counts = np.unique(top[inside], return_counts=True)
    model = LetterModel(language, [], [], [], [])
    for n in range(ORDER, 0, -1):
        ones, twos = np.sum(counts == 1), np.sum(counts == 2)
        discount = min(max(ones / max(ones + 2 * twos, 1), 0.1), 0.95)
        contexts, which = np.unique(keys >> np.uint64(16), return_inverse=True)
        totals = np.bincount(which, counts)
        followers = np.bincount(which)
        model.grams.insert(0, keys)
        model.shares.insert(0, (counts - discount) / totals[which])
        model.contexts.insert(0, contexts)
        model.weights.insert(0, discount * followers / totals)
        # The next order counts in how many different contexts each n-gram was seen.
        keys, counts = np.unique(keys & np.uint64((1 << 16 * (n - 1)) - 1), return_counts=True)
    codes, ends = _codes(held)
    logs = -model.log_probability(_grams(codes, ORDER))
    model.mean, model.spread = float(logs.mean()), float(logs.std())
    return model


def train(labelled: DataFrame, sample: int = SAMPLE) -> list[LetterModel]:
    """A model per language from (doc_id, text, lang); rows without any of text
    and lang are left out. Texts are cut into short pieces, of which each language gets
    as many as hold about ``sample`` characters. That bounds what one task and the driver
    get, and a language of few, very long texts is learned like any other."""
    known = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    totals = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.sum(F.length("text")).alias("n")).collect()}
    rates = F.create_map(*[F.lit(x) for k, n in totals.items() for x in (k, min(1.0, sample / n))])
    if not totals:
        return []
    size = max(1, min(PIECE, sample // 100))
    numbers = F.sequence(F.lit(0), F.floor((F.length("text") - 1) / size).cast("int"))
    drawn = lambda n: F.pmod(F.xxhash64("doc_id", F.lit("language"), n), F.lit(1 << 20)) / float(1 << 20)
    chosen = (known.withColumn("rate", F.try_element_at(rates, F.col("lang")))
              .select("doc_id", "lang", "text", F.explode(F.filter(numbers, lambda n: drawn(n) < F.col("rate"))).alias("piece"))
              .select("doc_id", "lang", "piece", F.substring("text", F.col("piece") * size + 1, F.lit(size)).alias("text")))
    schema = "lang string, part string, n int, keys binary, numbers binary"

    def learn(group: pa.Table) -> pa.Table:
        rows = group.sort_by([("doc_id", "ascending"), ("piece", "ascending")])
        m = fit(rows["lang"][0].as_py(), rows["text"].to_pylist())
        out = [(m.language, "scale", 0, b"", np.array([m.mean, m.spread]).tobytes())]
        for n in range(ORDER):
            out += [(m.language, "grams", n, m.grams[n].tobytes(), m.shares[n].astype(np.float32).tobytes()),
                    (m.language, "contexts", n, m.contexts[n].tobytes(), m.weights[n].astype(np.float32).tobytes())]
        return pa.Table.from_pylist([dict(zip(("lang", "part", "n", "keys", "numbers"), r)) for r in out],
                                    pa.schema([("lang", pa.string()), ("part", pa.string()), ("n", pa.int32()),
                                               ("keys", pa.binary()), ("numbers", pa.binary())]))

    models: dict[str, LetterModel] = {}
    for r in chosen.groupBy("lang").applyInArrow(learn, schema).orderBy("lang", "part", "n").collect():
        m = models.setdefault(r["lang"], LetterModel(r["lang"], [], [], [], []))
        if r["part"] == "scale":
            m.mean, m.spread = np.frombuffer(r["numbers"])
        else:
            keys, numbers = np.frombuffer(r["keys"], np.uint64), np.frombuffer(r["numbers"], np.float32)
            if r["part"] == "grams":
                m.grams.append(keys), m.shares.append(numbers)
            else:
                m.contexts.append(keys), m.weights.append(numbers)
    return list(models.values())


def costs(models: list[LetterModel], texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Nats per character of each text under each model, and the texts' lengths."""
    codes, ends = _codes(texts)
    # One lookup for each different n-gram of the chunk.
    different, which = np.unique(_grams(codes, ORDER), return_inverse=True)
    starts = np.concatenate([[0], ends[:-1]])
    lengths = np.maximum(ends - starts - (ORDER - 1), 1)
    total = np.empty((len(texts), len(models)))
    for k, m in enumerate(models):
        logs = np.concatenate([np.zeros(ORDER - 1), m.log_probability(different)[which]])
        for pad in range(ORDER - 1):
            logs[starts + pad] = 0
        total[:, k] = -np.add.reduceat(logs, starts)
    return total / lengths[:, None], lengths


def identified(docs: DataFrame, models: list[LetterModel], text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``rejected``.

    Texts that are null or have no letter are ``und`` and rejected, as are all
    texts when there is no model. The score weighs the best language against the
    others over at most 50 characters; ties go to the first language by name."""
    added = ["lang_pred", "score", "rejected"]
    kept = [c for c in docs.columns if c not in added]
    sent = docs.sparkSession.sparkContext.broadcast(models)  # bounded by SAMPLE per language

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = sent.value
        for batch in slices(batches):
            texts = batch.column(text).to_pylist()
            found: list[tuple[str, float, bool]] = [(UNKNOWN, 0.0, True)] * len(texts)
            letters = [i for i, t in enumerate(texts) if own and t and any(map(str.isalpha, t))]
            while letters:
                size, n = 0, 0
                while n < len(letters) and (not n or size + len(texts[letters[n]]) <= CHUNK):
                    size += len(texts[letters[n]])
                    n += 1
                now, letters = letters[:n], letters[n:]
                cost, lengths = costs(own, [texts[i] for i in now])
                best = cost.argmin(1)
                least = cost[np.arange(n), best]
                odds = np.exp(-(cost - least[:, None]) * np.minimum(lengths, 50)[:, None]).sum(1)
                limit = np.array([[m.mean, m.spread] for m in own])[best]
                far = least > limit[:, 0] + SLACK + ERRORS * limit[:, 1] / np.sqrt(lengths)
                for i, k, o, r in zip(now, best, odds, far):
                    found[i] = (own[k].language, float(1 / o), bool(r))
            columns = [pa.array(c, t) for c, t in zip(zip(*found), (pa.string(), pa.float64(), pa.bool_()))] if found \
                else [pa.array([], t) for t in (pa.string(), pa.float64(), pa.bool_())]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *columns], [*kept, *added])

    schema = T.StructType([docs.schema[c] for c in kept] + [
        T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
        T.StructField("rejected", T.BooleanType())])
    return docs.mapInArrow(run, schema)


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Predicted language of every document; a third of them is held out."""
    docs = documents(spark, base)
    held_out = remainder(F.col("doc_id"), 3) == 1
    models = train(docs.where(~held_out).select("doc_id", "text", "lang"))
    return (identified(docs.select("doc_id", held_out.alias("held_out"), "text"), models)
            .select("doc_id", "held_out", "lang_pred", "score", "rejected"))


def in_known_languages(docs: DataFrame) -> DataFrame:
    """The documents that no model rejects, learned from their own labels."""
    learnable = docs.select("doc_id", "text", "lang").where(remainder(F.col("doc_id"), 3) != 1)
    boxed = docs.select(F.struct("*").alias("_doc"), "text")
    return identified(boxed, train(learnable)).where(~F.col("rejected")).select("_doc.*")
