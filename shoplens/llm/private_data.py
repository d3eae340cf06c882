"""Personal data in texts: patterns of form, extended by learned contexts.

Four kinds are found by their form: e-mail addresses, IP addresses, card
numbers and phone numbers. These seeds then teach contexts: the two words in
front of them, however far away, where ``#`` stands for a word with a digit or an
``@``. A graph joins every context with the identifier-like values that
follow it (words with a digit or an ``@``). Scores pass between both sides for a
few rounds: a context is as good as its values, an unknown value as its best
contexts. What follows a good context is reported too, though its form is new, and
teaches further contexts in turn, until no new one is found.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.corpus import bound, documents, sent_if_small
from shoplens.session import stored

KINDS = ("email", "ip", "card", "phone")
#: Possessive repeats and the look-behinds (or the end of the previous match)
#: only spare the matcher attempts that can't succeed.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: Any word with a digit or an @.
CODE = r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D]*[0-9@][^\x20\x09-\x0D]*"
OCTETS = r"^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"

#: A context must precede this many different seeds, and be this sure of a kind.
MIN_SEEDS, MIN_SCORE, ROUNDS = 3, 0.8, 3
#: Distances at which running totals are joined; enough for an array of any length.
DISTANCES = [1 << k for k in range(31)]
#: Code points in a block of a text that is cut up to be put together anew.
BLOCK = 256

_SPAN = "array<struct<start:int,kind:int,end:int,value:string,context:string>>"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_card(match: Column) -> Column:
    return F.length(_digits(match)).between(14, 19) & F.call_function("luhn_check", _digits(match))


def _running(values: Column, join: Callable[[Column, Column], Column]) -> Column:
    """Running totals of an array: each pass joins entries twice as far apart, so
    that n entries take log2(n) passes and not n copies of a growing list."""
    return bound(values, lambda v: F.aggregate(
        F.slice(F.array(*map(F.lit, DISTANCES)), 1, F.ceil(F.log2(F.greatest(F.size(v), F.lit(1)))).cast("int")), v,
        lambda seen, d: F.transform(seen, lambda x, i: F.when(i >= d, join(x, F.get(seen, i - d))).otherwise(x))))


def _context(before: Column) -> Column:
    """The last two words in lower case, or '' where neither is a plain word."""
    pair = F.regexp_extract(before, r"(?<!\S)(\S++\s++\S++)\s++\S?\z", 1)
    plain = F.regexp_replace(F.regexp_replace(F.lower(pair), r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+", "#"), r"\s+", " ")
    return F.when(plain == "# #", "").otherwise(plain)


def _with_spans(df: DataFrame, name: str, pattern: str, kind: int, valid: Callable[[Column], Column],
                needs: Column) -> DataFrame:
    """Add the valid matches in ``body`` with their code-point positions and contexts.

    Splitting at the pattern gives the gaps between matches; running totals of
    their lengths give positions. A context may lie before the two previous matches'
    ends, so these belong to the text it is sought in. ``needs`` is a cheap test that
    spares the search in most texts."""
    pieces = F.arrays_zip(F.split("body", pattern, -1).alias("gap"),
                          F.regexp_extract_all("body", F.lit(pattern), F.lit(0)).alias("match"))
    sizes = F.transform("_pieces", lambda p: F.length(p["gap"]) + F.coalesce(F.length(p["match"]), F.lit(0)))

    def span(pieces: Column, ends: Column, piece: Column, i: Column) -> Column:
        end, last = F.get(ends, i), F.get(pieces, i - 1)
        before = F.concat(*[F.coalesce(part, F.lit("")) for part in (
            F.get(pieces, i - 2)["match"], last["gap"], last["match"], piece["gap"])])
        return F.when(piece["match"].isNotNull() & valid(piece["match"]), F.struct(
            (end - F.length(piece["match"])).alias("start"), F.lit(kind).alias("kind"), end.alias("end"),
            piece["match"].alias("value"), _context(before).alias("context")))

    return (df.withColumn("_pieces", F.when(needs, pieces))
            .withColumn("_sizes", sizes)
            .withColumn("_ends", _running(F.col("_sizes"), lambda a, b: a + b))
            .withColumn(name, bound(F.struct("_pieces", "_ends"), lambda b: F.transform(
                b["_pieces"], lambda p, i: span(b["_pieces"], b["_ends"], p, i))))
            .withColumn(name, F.coalesce(F.filter(name, lambda s: s.isNotNull()), F.array()).cast(_SPAN))
            .drop("_pieces", "_sizes", "_ends"))


def _outside(df: DataFrame) -> DataFrame:
    """Add ``others``: the ``codes`` that no span overlaps. Among all of them by start, a
    code is free if earlier spans end before it and later ones start behind it."""
    is_span = lambda s: s["kind"] < len(KINDS)
    ends = F.transform("_all", lambda s: F.when(is_span(s), s["end"]).otherwise(0))
    starts = F.reverse(F.transform("_all", lambda s: F.when(is_span(s), s["start"]).otherwise(F.lit(2**31 - 1))))
    free = lambda b, s, i: ~is_span(s) & (F.get(b["_reached"], i) <= s["start"]) & (
        F.get(b["_ahead"], F.size(b["_all"]) - 1 - i) >= s["end"])
    return (df.withColumn("_all", F.sort_array(F.concat("spans", "codes")))
            .withColumn("_ends", ends).withColumn("_starts", starts)
            .withColumn("_reached", _running(F.col("_ends"), F.greatest))
            .withColumn("_ahead", _running(F.col("_starts"), F.least))
            .withColumn("others", bound(F.struct("_all", "_reached", "_ahead"), lambda b: F.filter(
                b["_all"], lambda s, i: free(b, s, i)))))


def found_by_form(docs: DataFrame) -> DataFrame:
    """(doc_id, text_hash, spans, others): ``spans`` of the four forms by start and then
    kind, their ends exclusive; ``others`` are identifier-like words outside the spans.
    A null text counts as empty."""
    body = F.col("body")
    digit, always = body.rlike("[0-9]"), lambda m: F.lit(True)
    found = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("body"))
    for name, pattern, kind, valid, needs in (
            ("email", EMAIL, 0, always, body.contains("@")),
            ("ip", IP, 1, lambda m: m.rlike(OCTETS), digit & body.contains(".")),
            ("card", CARD, 2, _is_card, digit),
            ("phone", PHONE, 3, lambda m: F.length(_digits(m)).between(10, 15), body.contains("+")),
            ("codes", CODE, 4, always, digit | body.contains("@"))):
        found = _with_spans(found, name, pattern, kind, valid, needs)
    return (_outside(found.withColumn("spans", F.sort_array(F.concat(*KINDS))))
            .select("doc_id", F.xxhash64("body").alias("text_hash"), "spans", "others"))


def _scores(seeds: DataFrame, others: DataFrame, values: DataFrame) -> DataFrame:
    """(context, kind, score) from (context, value, kind) of the seeds.

    Seeds have score 1 for their kind. In each round a context's score is the
    mean score of its different values, and one of the ``others`` gets the mean
    score of the contexts it was seen in."""
    counts = seeds.groupBy("context", "kind").agg(F.count(F.lit(1)).alias("seeds"))
    # Only contexts with enough different seeds can be accepted.
    able = stored(counts.where(F.col("seeds") >= MIN_SEEDS).join(values, "context"))
    scores = able.withColumn("score", F.col("seeds") / F.col("values"))
    unknown = stored(others.join(able.select("context", "kind"), "context"))
    for _ in range(ROUNDS):
        worth = unknown.join(scores, ["context", "kind"]).groupBy("value", "kind").agg(F.avg("score").alias("worth"))
        gained = unknown.join(worth, ["value", "kind"]).groupBy("context", "kind").agg(F.sum("worth").alias("gained"))
        scores = stored(able.join(gained, ["context", "kind"], "left").withColumn(
            "score", (F.col("seeds") + F.coalesce("gained", F.lit(0.0))) / F.col("values")))
    return scores.select("context", "kind", "score")


def learned_contexts(found: DataFrame) -> DataFrame:
    """(context, kind, score) of the contexts that reliably precede a kind.

    The values behind accepted contexts become seeds of the next generation; the
    last one accepts no new context. Repeated texts count once, as their values are
    the same."""
    edges = stored(found.select(F.explode(F.concat("spans", "others")).alias("s"))
                   .where(F.col("s.context") != "")
                   .select("s.context", "s.value", "s.kind").distinct())
    values = stored(edges.groupBy("context").agg(F.count(F.lit(1)).alias("values")))
    by_form = edges.where(F.col("kind") < len(KINDS))
    others = edges.where(F.col("kind") == len(KINDS)).drop("kind")
    seeds, unknown, accepted = by_form, others, None
    while True:
        new = _scores(seeds, unknown, values).where(F.col("score") >= MIN_SCORE)
        if accepted is not None:
            new = new.join(accepted, ["context", "kind"], "left_anti")
        new = stored(new)
        if new.isEmpty():
            return new if accepted is None else accepted
        accepted = new if accepted is None else stored(accepted.unionByName(new))
        taught = stored(others.join(accepted, "context").groupBy("value").agg(
            F.max_by("kind", F.struct("score", -F.col("kind"))).alias("kind")))
        seeds = by_form.unionByName(others.join(taught, "value"))
        unknown = others.join(taught, "value", "left_anti")


def private_spans(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, text_hash, ``spans`` found by form, and
    ``learned`` spans found by context. Equal rows get equal results; rows that
    share an id but not a text are kept apart by the text's hash."""
    found = stored(found_by_form(docs))
    contexts = learned_contexts(found).withColumnRenamed("kind", "meant")
    learned = (found.select("doc_id", "text_hash", F.explode("others").alias("s"))
               .join(contexts, F.col("s.context") == F.col("context"))
               .groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "s")
               .agg(F.max_by("meant", F.struct("score", -F.col("meant"))).alias("meant"))
               .groupBy("_id", "_hash")
               .agg(F.sort_array(F.collect_list(F.struct(
                   F.col("s.start").alias("start"), F.col("meant").alias("kind"), F.col("s.end").alias("end"),
                   F.col("s.value").alias("value"), F.col("s.context").alias("context")))).alias("learned")))
    return (found.join(learned, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")), "left")
            .select("doc_id", "text_hash", "spans", F.coalesce("learned", F.array().cast(_SPAN)).alias("learned")))


def as_text(spans: Column) -> Column:
    """``kind:start:end`` entries joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def _redacted(df: DataFrame) -> DataFrame:
    """Add ``_clean``: ``_text`` with each of ``_spans`` replaced by ``<KIND>``.
    Overlapping spans are replaced once, by the first one's kind.

    What lies between spans is read from blocks of the text, since finding a position
    in a text means counting from its start."""
    names = F.array(*[F.lit(f"<{k.upper()}>") for k in KINDS])
    block = lambda at: F.floor(at / BLOCK).cast("int")

    def between(blocks: Column, start: Column, end: Column) -> Column:
        near = F.array_join(F.slice(blocks, block(start) + 1, block(end) - block(start) + 1), "")
        return F.substring(near, start % BLOCK + 1, end - start)

    def replaced(b: Column, span: Column, i: Column) -> Column:
        done = F.coalesce(F.get(b["_reached"], i - 1), F.lit(0))
        return F.when(span["start"] >= done, F.concat(
            between(b["_blocks"], done, span["start"]), F.get(names, span["kind"]))).otherwise("")

    parts = bound(F.struct("_blocks", "_reached", "_spans"), lambda b: F.concat(
        F.transform(b["_spans"], lambda s, i: replaced(b, s, i)),
        F.array(between(b["_blocks"], F.element_at(b["_reached"], -1), F.length("_text")))))
    return (df.withColumn("_blocks", F.when(F.col("_spans").isNotNull(), F.regexp_extract_all(
                "_text", F.lit("(?s).{1,%d}" % BLOCK), F.lit(0))))
            .withColumn("_ends", F.transform("_spans", lambda s: s["end"]))
            .withColumn("_reached", _running(F.col("_ends"), F.greatest))
            .withColumn("_clean", F.when(F.col("_spans").isNull(), F.col("_text")).otherwise(F.array_join(parts, ""))))


def without_private_data(docs: DataFrame) -> DataFrame:
    """The documents with personal data replaced; n_chars follows the text.
    Texts without any stay as they are, null ones too."""
    places = F.transform(F.sort_array(F.concat("spans", "learned")), lambda s: F.struct(
        s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    spans = (private_spans(docs).select("doc_id", "text_hash", places.alias("_spans"))
             .where(F.size("_spans") > 0).distinct()
             .withColumnsRenamed({"doc_id": "_id", "text_hash": "_hash"}))
    spans = sent_if_small(spans, 1_000_000, F.size("_spans"))
    same = F.col("_doc.doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("_doc.text") == F.col("_hash"))
    boxed = _redacted(docs.select(F.struct("*").alias("_doc")).join(spans, same, "left")
                      .select("_doc", "_spans", F.col("_doc.text").alias("_text")))
    new = {"text": F.col("_clean"), "n_chars": F.when(
        F.col("_clean").eqNullSafe(F.col("_doc.text")), F.col("_doc.n_chars")).otherwise(F.length("_clean"))}
    return boxed.select(*[new.get(c, F.col(f"_doc.`{c}`")).cast(docs.schema[c].dataType).alias(c) for c in docs.columns])


def private_data(spark: SparkSession, base: str) -> DataFrame:
    """Personal data found in every document, counted and located."""
    spans = private_spans(documents(spark, base))
    count = lambda k: F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long")
    return spans.select("doc_id", *[count(k).alias(f"n_{name}") for k, name in enumerate(KINDS)],
                        F.sha2(as_text(F.col("spans")), 256).alias("base_sha256"),
                        as_text(F.sort_array(F.concat("spans", "learned"))).alias("spans"))
