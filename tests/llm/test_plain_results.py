"""Mixing, quality measures and edited texts against plain Python."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shoplens.llm import fingerprints, quality_rules, source_mix


@pytest.fixture(scope="module")
def texts():
    # Made-up words, symbols and line breaks, thrown together on purpose.
    draw = random.Random(9)
    parts = ["a", "b", "b", "río", "#", "x|y", "\U0001f600", "\n", "\n", "a b\n", " ", "\t", " "]
    return [None, "", " \n ", "one", *["".join(draw.choice(parts) + draw.choice(["", " "]) for _ in range(draw.randrange(80)))
                                       for _ in range(150)]]


def test_preferred_documents_are_taken_more_often(spark):
    likings = (1.0, 0.5, 0.2)
    docs = spark.range(12_000).select(
        F.col("id").alias("doc_id"), F.concat(F.lit("s"), F.col("id") % 2).alias("source"),
        F.get(F.array(*map(F.lit, likings)), F.floor(F.col("id") / 2) % 3).alias("liking"), (F.col("id") % 7 + 1).alias("words"))
    for weights in ((3.0, 1.0), (1.0, 1.0)):
        rows = source_mix.mix(docs, F.col("words"), F.col("liking"), weights).groupBy("source", "liking").agg(
            F.avg("copies").alias("copies"), F.sum("size").alias("size"), F.sum(F.col("copies") * F.col("size")).alias("taken"),
            F.first("target").alias("target")).collect()
        for source in ("s0", "s1"):
            own = [r for r in rows if r["source"] == source]
            assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 7
            low, high = 0.0, 20.0
            for _ in range(60):
                level = (low + high) / 2
                enough = sum(r["size"] * min(2, level * r["liking"]) for r in own) >= own[0]["target"]
                low, high = (low, level) if enough else (level, high)
            assert all(abs(r["copies"] - min(2, high * r["liking"])) < 0.05 for r in own)


def test_variety_of_words(spark, texts):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    for r in docs.select("text", source_mix.variety(F.col("text")).alias("v")).collect():
        found = re.findall(r"[^\x20\x09-\x0D]+", r["text"] or "")
        assert r["v"] == pytest.approx((1 + len(set(found)) / len(found)) / 2 if found else 1)


def test_quality_measures(spark, texts):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    for r in quality_rules.measure(docs).collect():
        text = r["text"] or ""
        found = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = [tuple(found[i:i + 3]) for i in range(len(found) - 2)]
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_edited_texts(spark, texts, scratch_dir):
    # Ids far apart fall into different blocks.
    ids = [i * 977 for i in range(len(texts))]
    spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    got = {r["doc_id"]: r for r in fingerprints.edit_resistance(spark, scratch_dir).collect()}
    plain = [t or "" for t in texts]
    prints = {}
    for i, text in enumerate(plain):
        half, following = len(text) // 2, plain[i - 1]
        edited = text[:len(text) - half] + following[:half]
        row = got[ids[i]]
        assert (row["n_chars"], row["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= row["near_edited"] <= 1 and 0 <= row["near_next"] <= 1
        assert prints.setdefault(text, row["fingerprint"]) == row["fingerprint"]
        if edited == text:
            assert row["edited_fingerprint"] == row["fingerprint"]
