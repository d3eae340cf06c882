"""Corpus operators against brute force, on small made-up texts with nulls, empty
and repeated rows, very long texts and extra columns with clashing names. All
addresses and numbers in them are invented for the test."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from shoplens.llm import (context_tree, fingerprints, language_id, licenses, near_duplicates, pieces, private_data,
                          quality_rules, repeated_spans, source_mix)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, ids string, score double"


def made_up(seed: int, n: int, words: str = "the of and a river stone light under seven bridge old far") -> str:
    return " ".join(random.Random(seed).choices(words.split(), k=n))


@pytest.fixture(scope="module")
def rows():
    base = made_up(1, 120)
    near = base.replace(base[:12], "changed word", 1)
    texts = [base, base, near, None, "", " \n ", "one", "one", made_up(2, 3000), made_up(3, 90) + "\n" + base[60:400],
             "der Fluß und die Brücke " * 9, "x" * 70_000]
    out = [(i, t, "de" if t and "Fluß" in t else "en", "s%d" % (i % 3) if i % 4 else None, len(t or ""), 1, "i", 0.5)
           for i, t in enumerate(texts)]
    return [*out, out[0], (None, base, None, None, 1, 1, "i", 0.5)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def shingle_set(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_all_pairs(docs, none, rows):
    sets = [(r[0], shingle_set(r[1])) for r in rows]
    group = list(range(len(sets)))
    for i, (_, a) in enumerate(sets):
        for j, (_, b) in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min((d for (d, _), h in zip(sets, group) if h == g and d is not None), default=None) for g in group}
    expected = sorted((str(d), len(s), str(least[g])) for (d, s), g in zip(sets, group))
    got = near_duplicates.near_duplicate_groups(docs).collect()
    assert sorted((str(r["doc_id"]), r["n_shingles"], str(r["component_id"])) for r in got) == expected
    assert near_duplicates.near_duplicate_groups(none).count() == 0


def test_prefix_tree_connects_what_all_pairs_connect():
    draw = np.random.default_rng(5)
    base = np.arange(60)
    sets = [np.unique(np.where(draw.random(60) < 0.12, draw.integers(60, 90, 60), base)) for _ in range(40)]

    def groups(pairs):
        root = list(range(len(sets)))
        for a, b in pairs:
            root = [root[a] if r == root[b] else r for r in root]
        return [root.index(r) for r in root]

    similar = [(i, j) for i in range(40) for j in range(i) if 5 * len(np.intersect1d(sets[i], sets[j]))
               >= 4 * len(np.union1d(sets[i], sets[j]))]
    assert similar and groups(near_duplicates.links(sets, len(sets))) == groups(similar)


def test_repeated_passages_match_brute_force(docs, none, rows):
    seen, expected = {}, {}
    for doc_id, text in sorted({(r[0] if r[0] is not None else 1 << 62, r[1] or "") for r in rows}):
        data = text.encode()
        gone = bytearray(len(data))
        spans = [data[i:i + 50] for i in range(len(data) - 49)]
        for i, s in enumerate(spans):
            if seen.get(s, doc_id) < doc_id:
                gone[i:i + 50] = b"\1" * 50
        for s in spans:
            seen.setdefault(s, doc_id)
        if any(gone):
            expected[hashlib.sha256(bytes(b for b, g in zip(data, gone) if not g)).hexdigest(), sum(gone)] = 1
    got = repeated_spans.removed_repeats(docs).where("removed > 0").collect()
    assert {(r["sha256"], r["removed"]) for r in got} == set(expected)
    assert repeated_spans.removed_repeats(none).count() == 0


def test_suffix_order_is_exact():
    for size, letters in ((1, 1), (50, 1), (300, 2), (300, 90)):
        text = np.random.default_rng(size).integers(1, letters + 1, size).astype(np.uint8)
        ordered = [text.tobytes()[i:i + 50] for i in repeated_spans.suffix_order(text)]
        assert ordered == sorted(ordered) and len(ordered) == size


def test_ids_equal_those_of_the_library(docs, none, rows):
    model = pieces.read_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    both = pieces.decoded(pieces.encoded(docs, model), model).select("text", "ids", "decoded").collect()
    assert len(both) == len(rows)
    for r in both:
        ids = library.encode(r["text"] or "", add_eos=True)
        assert r["ids"] == ids and r["decoded"] == library.decode(ids)
    assert pieces.encoded(none, model).count() == 0


def test_tree_gives_a_distribution_and_learns(spark, docs, none):
    known = docs.where(F.col("doc_id") != 8)
    counts = context_tree.counted(known)
    tree = context_tree.train(counts)
    assert np.allclose((10.0 ** tree.cost).sum(1), 1, atol=1e-3)
    own, other = tree.score([made_up(1, 120).encode(), b"zqj " * 150])
    assert own > other
    scored = context_tree.scored(docs.withColumn("found", F.lit("own")), counts).collect()
    assert len(scored) == docs.count() and all(r["score"] < 0 and r["found"] == "own" for r in scored)
    trained = Counter(w for r in known.collect() for w in [*(r["text"] or "").lower().encode().split(), None])
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    for r in scored:
        tokens = [*(texts[r["doc_id"]] or "").lower().encode().split(), None]
        total, kinds = sum(trained.values()), len(trained)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(tokens), sum(w in trained for w in tokens), total)
        assert np.isclose(r["base_score"], sum(np.log10((trained[w] + 1) / (total + kinds + 1)) for w in tokens))
    assert context_tree.scored(docs, context_tree.counted(none)).count() == docs.count()


def test_short_parts_are_merged_like_long_ones():
    table = pieces.PieceTable(pieces.read_model())
    letters = random.Random(7)
    for size in range(1, 40):
        part = pieces.SPACE + "".join(letters.choices("etaoinshrdlu.-Fß京", k=size))
        assert table.merged(part) == table.pieces(part)


def tree_scores(known, texts):
    """log10 probabilities by a plain walk over every context of the known texts."""
    def decisions(text):
        data = b"\xff" * 6 + text + b"\xff"
        return [(data[at - 6:at], 1 << bit | data[at] >> 8 - bit, data[at] >> 7 - bit & 1)
                for at in range(6, len(data)) for bit in range(8)]

    split, product, weight = defaultdict(lambda: [0, 0]), Counter(), {}
    for context, before, bit in (x for t in known for x in decisions(t)):
        for d in range(7):
            split[context[6 - d:], before][bit] += 1
    for (context, before), (a, b) in sorted(split.items(), key=lambda x: -len(x[0][0])):
        own = mixed = math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.log(math.pi) - math.lgamma(a + b + 1)
        if len(context) < 6:
            mixed = np.logaddexp(own, product[context, before]) - math.log(2)
        weight[context, before] = math.exp(own - math.log(2) - mixed) if len(context) < 6 else 1
        if context:
            product[context[1:], before] += mixed
    for text in texts:
        total = 0
        for context, before, bit in decisions(text):
            sure, left, zero = 0, 1, 0.5
            for key in ((context[6 - d:], before) for d in range(7)):
                if key not in split:
                    break
                own = (split[key][0] + 0.5) / (sum(split[key]) + 1)
                sure, left = sure + left * weight[key] * own, left * (1 - weight[key])
                zero = sure + left * own
            total += math.log10(1 - zero if bit else zero)
        yield total


def test_tree_learns_from_every_context(spark, monkeypatch):
    letters = "".join(random.Random(5).choices("abcdefghijklmnopqrstuvwxyz ", k=13_000))  # over 40,000 contexts
    known = [letters[:9000], letters[9000:], made_up(4, 50), "", made_up(4, 50)]
    texts = [*known, letters[4000:4200], "Fluß, neu", made_up(6, 30)]
    monkeypatch.setattr(context_tree, "RUNS", 500)
    monkeypatch.setattr(context_tree, "BUCKET", 5000)
    counts = context_tree.counted(spark.createDataFrame([(t,) for t in known], "text string"))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["score"] for r in context_tree.scored(docs, counts).collect()}
    expected = tree_scores([t.encode() for t in known], [t.encode().lower() for t in texts])
    assert np.allclose([got[i] for i in range(len(texts))], list(expected), rtol=1e-5)


def test_runs_are_counted_in_few_rows(spark):
    texts = [made_up(8, 4000), made_up(9, 4000), made_up(8, 50).upper(), "Fluß", "", None]
    expected = Counter()
    for text in texts:
        data = b"\xff" * 6 + (text or "").encode().lower() + b"\xff"
        expected.update((data[at - 6:at][::-1], data[at]) for at in range(6, len(data)))
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)
    rows = context_tree.counted(docs).where("head is not null").collect()
    got = {}
    for r in rows:
        for tail, n in zip(np.frombuffer(r["tails"], np.uint32), np.frombuffer(r["times"], np.int64), strict=True):
            run = (r["head"] << 32 | int(tail)).to_bytes(7)
            got[run[:6], run[6]] = n
    assert got == expected
    assert len(rows) == len({before[:3] for before, _ in expected}) < len(expected) / 3


def test_languages_are_told_apart(spark, none):
    texts = {"en": "the of and that with this from have", "de": "der und nicht eine auch sich werden über"}
    rows = [(i, made_up(i, 40, texts[k]), k) for i in range(60) for k in [("en", "de")[i % 2]]]
    labelled = spark.createDataFrame([*rows, (99, None, "en"), (98, "12", None)], "doc_id long, text string, lang string")
    models = language_id.train(labelled.where("doc_id < 40"))
    got = {r["doc_id"]: r for r in language_id.identified(labelled, models).collect()}
    assert all(got[i]["lang_pred"] == k and not got[i]["rejected"] for i, _, k in rows if i >= 40)
    assert got[99]["lang_pred"] == got[98]["lang_pred"] == "und" and got[99]["rejected"]
    assert language_id.train(none) == [] and language_id.identified(none, []).count() == 0


def test_personal_data_is_found_and_replaced(spark, none):
    text = "é write to ann.lee@mail.example.org or +1 (555) 010-9999, from 10.0.0.256 and 10.0.0.25"
    docs = spark.createDataFrame([(1, text, 3), (2, None, None), (1, "clean", 5)], "doc_id long, text string, n_chars int")
    found = {r["text_hash"]: private_data_text(r["spans"]) for r in private_data.private_spans(docs).collect()}
    start = text.index
    assert sorted(found.values()) == ["", "", ",".join(
        f"{k}:{start(v)}:{start(v) + len(v)}" for k, v in (("email", "ann.lee@mail.example.org"),
                                                           ("phone", "+1 (555) 010-9999"))) +
        f",ip:{start('10.0.0.25', start('256'))}:{len(text)}"]
    clean = {r["text"] for r in private_data.without_private_data(docs).collect()}
    assert clean == {"é write to <EMAIL> or <PHONE>, from 10.0.0.256 and <IP>", None, "clean"}
    assert private_data.private_spans(none).count() == 0


def private_data_text(spans):
    return ",".join(f"{private_data.KINDS[s['kind']]}:{s['start']}:{s['end']}" for s in spans)


def test_contexts_reveal_new_identifiers(spark):
    rows = [(i, f"please call desk +1 555 010 {1000 + i} today") for i in range(9)] + [(50, "please call desk 0800-HELP now")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    learned = {r["doc_id"]: [s["value"] for s in r["learned"]] for r in private_data.private_spans(docs).collect()}
    assert learned[50] == ["0800-HELP"] and not any(learned[i] for i in range(9))


def test_mix_meets_targets_and_repeats(spark, none):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, F.concat(
        F.lit("s"), F.col("id") % 3)).alias("source"), (F.col("id") % 17).alias("words"))
    once, again = (source_mix.mix(docs, F.col("words")).groupBy("source").agg(
        F.sum(F.col("copies") * F.col("size")).alias("taken"), F.first("target").alias("target"),
        F.max("copies").alias("most")).orderBy("source").collect() for _ in range(2))
    assert once == again and all(abs(r["taken"] - r["target"]) <= 17 and r["most"] <= 2 for r in once)
    assert source_mix.mixed_documents(none).count() == 0


def test_quality_of_hosts(docs, spark, none, rows):
    verdicts = quality_rules.quality_verdicts(docs)
    assert verdicts.count() == len(rows) and verdicts.where("base_failed and kept").count() == 0
    bad = spark.createDataFrame([(i, "spam " * 60 if i < 90 else made_up(i, 80, " ".join(map(str, range(500)))), "bad" if i < 100 else "good")
                                 for i in range(200)], "doc_id long, text string, source string")
    kept = {r["doc_id"] for r in quality_rules.quality_verdicts(bad).where("kept").collect()}
    assert kept == set(range(100, 200))
    assert quality_rules.quality_verdicts(none).count() == 0


def test_fingerprints_keep_the_match_guarantee(spark, none):
    shared = made_up(7, fingerprints.SHINGLE + fingerprints.WINDOW - 1, " ".join(map(str, range(99))))
    docs = spark.createDataFrame([(1, "a b c " + shared), (2, shared + " d e"), (3, None)], "doc_id long, text string")
    a, b, c = (r["fingerprint"] for r in fingerprints.fingerprints(docs).orderBy("doc_id").collect())
    assert {x["hash"] for x in a} & {x["hash"] for x in b} and c == []
    follow = {r["doc_id"]: r["next_text"] for r in fingerprints.with_next(docs).collect()}
    assert follow[3] == shared + " d e" and follow[1] == ""
    assert fingerprints.with_next(none).count() == 0


def test_licences_need_their_exact_version(spark, none):
    docs = spark.createDataFrame([(1, "x\nReleased under the MIT License."), (2, "Licensed under CC BY-NC 3.0."), (3, None),
                                  (4, "her driving license expired")], "doc_id long, text string")
    assert [(r["doc_id"], r["line"], r["license"]) for r in licenses.license_notices(docs).collect()] == [(1, 2, "MIT")]
    assert licenses.license_notices(none).count() == 0


def test_licences_inside_long_lines_are_all_found(spark):
    words = made_up(4, 6000).split()
    words[2000], words[5000] = "Released under the MIT License.", "Licensed under the Apache License, Version 2.0."
    wrapped = "x\nLicensed under the Apache\nLicense, Version 2.0."
    docs = spark.createDataFrame([(1, " ".join(words)), (2, wrapped)], "doc_id long, text string")
    assert sorted((r["doc_id"], r["line"], r["license"]) for r in licenses.license_notices(docs).collect()) == [
        (1, 1, "Apache-2.0"), (1, 1, "MIT"), (2, 2, "Apache-2.0")]


@pytest.mark.parametrize("text", ["All rights reserved.", "Copyright 2020 Some Name. All rights reserved."])
def test_reserved_rights_are_found(text):
    assert [n[2] for n in licenses.Templates(licenses.TEMPLATES).notices(text)] == ["LicenseRef-Proprietary"]


def test_licences_are_told_apart_to_the_last_word():
    known = licenses.Templates(licenses.TEMPLATES)
    for name, text in [*licenses.TEMPLATES, *[
            ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
            ("Apache-1.1", "Licensed under the Apache License, Version 1.1."), ("GPL-3.0", "released under GPLv3"),
            ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.")]]:
        assert [n[2] for n in known.notices(f"before it. {text} And after")] == [name]
    for text in ("Licensed under the Apache License, Version 3.0.", "SPDX-License-Identifier: MIT-0"):
        assert not list(known.notices(text))


def test_learned_identifiers_teach_further_contexts(spark):
    # All numbers and codes are made up for the test.
    texts = [*[f"please call desk +1 555 010 {1000 + i} today" for i in range(20)],
             *[f"please call desk {c}-HELP now" for c in (11, 12, 13)],
             *[f"the night line {c}-HELP rings" for c in (11, 12, 13, 21, 22, 23)],
             *[f"his spare extension {c}-HELP rings" for c in (21, 22, 23, 31)], "in the year 1999 it rained"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    learned = {s["value"] for r in private_data.private_spans(docs).collect() for s in r["learned"]}
    assert learned == {f"{c}-HELP" for c in (11, 12, 13, 21, 22, 23, 31)}


def test_one_row_of_each_group_stays(spark):
    text, other = made_up(5, 200), made_up(6, 200)
    docs = spark.createDataFrame([(None, text), (None, text + " end"), (3, text), (3, text), (4, text), (None, other),
                                  (None, other), (8, None), (9, None)], "doc_id long, text string")
    kept = [(r["doc_id"], r["text"]) for r in near_duplicates.one_of_each_group(docs).collect()]
    assert sorted(kept, key=str) == sorted([(3, text), (None, other), (8, None), (9, None)], key=str)


def test_repeats_with_null_characters_are_removed(spark):
    # The null character is put in on purpose.
    passage = made_up(7, 6) + "\0" + made_up(8, 6)
    docs = spark.createDataFrame([(1, passage), (2, "Q" + passage + "Z")], "doc_id long, text string")
    assert [(r["removed"], bytes(r["kept"])) for r in repeated_spans.removed_repeats(docs).collect()] == [(len(passage), b"QZ")]


def test_languages_of_few_long_texts_are_learned(spark):
    """However small the sample, each language gets its share of it."""
    texts = {"en": "the of and that with this from have", "de": "der und nicht eine auch sich werden über"}
    rows = ([(i, made_up(i, 60_000, texts["en"]), "en") for i in range(3)] + [(i, made_up(i, 40, texts["de"]), "de") for i in range(3, 53)]
            + [(99, made_up(99, 300_000, "bonjour merci votre toujours"), "fr")])
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    models = language_id.train(labelled, sample=5000)
    assert {m.language for m in models} == {"en", "de", "fr"}
    kept = language_id.identified(labelled, models).where("lang_pred = lang and not rejected").count()
    assert kept == len(rows)
