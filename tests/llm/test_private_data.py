"""Personal data by form equals plain regular expressions, also on long texts."""

from __future__ import annotations

import random
import re

from shoplens.llm import private_data


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) by the definitions of the four forms."""
    digits = lambda m: re.sub("[^0-9]", "", m)
    forms = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
             (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
             (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15)]
    return sorted((m.start(), kind, m.end()) for kind, (form, valid) in enumerate(forms)
                  for m in re.finditer(form, text) if valid(m.group()))


def plain_redaction(text: str, spans: list[tuple[int, int, int]]) -> str:
    out, done = [], 0
    for start, kind, end in spans:
        if start >= done:
            out += [text[done:start], f"<{private_data.KINDS[kind].upper()}>"]
        done = max(done, end)
    return "".join(out) + text[done:]


def test_random_texts_equal_plain_patterns(spark):
    # Made-up fragments of identifiers, thrown together on purpose.
    draw = random.Random(4)
    parts = ["a.b@c.de", "@", "+", "+1 (555) 010-9999", "10.0.0.1", "300.1.1.1.7", "4111 1111 1111 1111", "4", "-", ".", " ",
             " ", "\n", "é", "\U0001f600", "word", "12", "x7", "4111111111111111"]
    texts = ["".join(draw.choices(parts, k=draw.randrange(60))) for _ in range(400)]
    texts.append(" ".join(draw.choices(parts, k=4000)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "length(text) AS n_chars")
    rows = private_data.private_spans(docs).collect()
    learned = {r["doc_id"]: [(s["start"], s["kind"], s["end"]) for s in r["learned"]] for r in rows}
    assert {r["doc_id"]: [(s["start"], s["kind"], s["end"]) for s in r["spans"]] for r in rows} == {
        i: plain_spans(t) for i, t in enumerate(texts)}
    clean = {r["doc_id"]: r["text"] for r in private_data.without_private_data(docs).collect()}
    assert clean == {i: plain_redaction(t, sorted(plain_spans(t) + learned[i])) for i, t in enumerate(texts)}
    codes = {r["doc_id"]: [(s["start"], s["end"]) for s in r["others"]] for r in private_data.found_by_form(docs).collect()}
    assert codes == {i: [m.span() for m in re.finditer(r"[^\x20\x09-\x0D]*[0-9@][^\x20\x09-\x0D]*", t)
                         if all(m.end() <= a or b <= m.start() for a, _, b in plain_spans(t))] for i, t in enumerate(texts)}


def test_a_text_of_many_numbers_is_searched_whole(spark):
    text = " ".join(f"{i}" if i % 50 else f"10.0.{i % 256}.7" for i in range(100_000))
    docs = spark.createDataFrame([(1, text, len(text))], "doc_id long, text string, n_chars int")
    assert private_data.without_private_data(docs).first()["text"].count("<IP>") == 2000


def test_contexts_lie_behind_wide_gaps_and_other_identifiers(spark):
    rows = ([f"mail a{i}@b.example desk" + " " * 200 + f"+1 555 010 {1000 + i} today" for i in range(9)]
            + ["mail zed@b.example desk 0800-HELP now", "mail desk 0900-HELP now"])
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    assert [s["value"] for r in private_data.private_spans(docs).collect() for s in r["learned"]] == ["0800-HELP"]
