"""Spelling groups against a comparison of all pairs, on made-up words."""

from __future__ import annotations

import random

from shoplens.llm import spelling_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def plain_groups(counts: dict[str, int], ratio: int) -> set[tuple]:
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(v, key=lambda u: (-counts[u], u)) for w, v in near.items() if v}
    form = {w: b for w, b in best.items() if counts[b] >= ratio * counts[w]}

    def root(word):
        return root(form[word]) if word in form else word

    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def test_groups_equal_comparing_all_pairs(spark):
    draw = random.Random(3)
    words = {"".join(draw.choices("abé", k=draw.randint(1, 8))) for _ in range(300)}
    long = "".join(draw.choices("acgt", k=3000))
    words |= {long, long[:-1], long[1:], "a" * 500, "a" * 501, "b" + "a" * 499, long[:1500] + "x" + long[1501:], "日本語", "日本誤"}
    counts = {w: draw.choice([1, 2, 3, 30, 400, 5000]) for w in words}
    rows = [(w, n, 1) for w, n in counts.items()] + [(None, 4, 1), ("", 9, 1)]
    table = spark.createDataFrame(rows, "word string, n long, id int")
    got = spelling_variants.spelling_groups(table.repartition(5)).collect()
    assert len(got) == len(counts) and set(map(tuple, got)) == plain_groups(counts, 10)


def test_words_are_counted_from_runs(spark):
    runs = spark.createDataFrame([("letters",)] * 3 + [("sixsix",)] * 2 + [("onlyonce",), (None,)], "run string")
    assert [tuple(r) for r in spelling_variants.word_counts(runs).collect()] == [("letters", 3)]


def test_no_words(spark):
    assert spelling_variants.spelling_groups(spark.createDataFrame([], "word string, n long")).count() == 0
