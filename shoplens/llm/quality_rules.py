"""Quality rules per document, and verdicts per host.

Each document is measured against simple rules (too few words, too much
repetition). A host (site, source) whose documents mostly fail is dropped as
a whole: failures are counted per host, and each host's rate is shrunk towards
the mean of all hosts by a beta prior fitted to the hosts themselves, so a host
with two documents is not condemned by one failure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.corpus import WORD, bound, documents, words
from shoplens.session import stored

MIN_WORDS = 50
#: A document fails when more than this share of its words lies in repeats.
MAX_REPEATED = 0.5
#: A host is dropped when its shrunk failure rate exceeds this.
MAX_HOST_RATE = 0.5


def repeated_words(tokens: Column, width: int = 3) -> Column:
    """Words inside windows of ``width`` words that occur at least twice.

    Window hashes are sorted together with their positions, so equal windows
    are neighbours: n log n in the length of the text."""
    windows = F.transform(
        F.sequence(F.lit(1), F.size(tokens) - (width - 1)),
        lambda i: F.struct(F.xxhash64(*[F.get(tokens, i - 1 + k) for k in range(width)]).alias("h"),
                           i.alias("i")))

    def starts(ordered: Column) -> Column:
        def has_twin(w: Column, k: Column) -> Column:
            return ((w["h"] == F.get(ordered, k + 1)["h"])
                    | F.coalesce(w["h"] == F.get(ordered, k - 1)["h"], F.lit(False)))
        return F.transform(F.filter(ordered, has_twin), lambda w: w["i"])

    covered = F.aggregate(
        F.sort_array(bound(F.sort_array(windows), starts)),
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, i: F.struct((a["n"] + i + width - F.greatest(i, a["end"])).alias("n"),
                              (i + width).alias("end")),
        lambda a: a["n"])
    return F.when(F.size(tokens) < width + 1, 0).otherwise(covered).cast("long")


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add word, symbol and repetition counts; a null text counts as empty.

    A repeated line is one with a word that equals an earlier line."""
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(WORD))
    parts = docs.withColumns({"_tokens": words(F.col(text)), "_lines": lines,
                              "n_symbols": F.length(F.regexp_replace(body, r"[^#*$%&|<>]+", "")).cast("long")})
    tokens = F.col("_tokens")
    return parts.withColumns({
        "n_words": F.size(tokens).cast("long"),
        "word_chars": F.length(F.array_join(tokens, "")).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": repeated_words(tokens),
    }).drop("_tokens", "_lines")


def host_verdicts(failures: DataFrame, host: str, rules: list[str],
                  max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """(host, host_rate, host_kept) from boolean rule columns.

    For every rule, the prior beta(m*s, (1-m)*s) has the overall failure rate
    m as mean; its strength s comes from how much more the hosts differ than
    chance alone explains. A host is kept while every shrunk rate is at most
    ``max_rate``. Null is a host like any other."""
    counts = failures.groupBy(host).agg(
        F.count(F.lit(1)).alias("_n"), *[F.count_if(rule).alias(rule) for rule in rules])
    overall = counts.agg(F.sum("_n").alias("all"), F.sum(F.col("_n") * F.col("_n")).alias("squares"),
                         F.count(F.lit(1)).alias("hosts"),
                         *[(F.sum(rule) / F.sum("_n")).alias(f"mean_{rule}") for rule in rules])
    tallied = counts.join(F.broadcast(overall))  # one row
    between = tallied.groupBy("all", "squares", "hosts", *[f"mean_{r}" for r in rules]).agg(
        *[F.sum(F.col("_n") * F.pow(F.col(r) / F.col("_n") - F.col(f"mean_{r}"), 2)).alias(f"spread_{r}")
          for r in rules])
    free = F.col("hosts") - 1
    prior = []
    for r in rules:
        noise = F.col(f"mean_{r}") * (1 - F.col(f"mean_{r}"))
        excess = F.try_divide(F.col(f"spread_{r}") - free * noise,
                              noise * (F.col("all") - F.col("squares") / F.col("all") - free))
        share = F.least(F.greatest(F.coalesce(excess, F.lit(0.0)), F.lit(1e-6)), F.lit(1 - 1e-6))
        prior += [F.col(f"mean_{r}"), (1 / share - 1).alias(f"strength_{r}")]
    shrunk = F.greatest(F.lit(0.0), *[
        (F.col(r) + F.col(f"mean_{r}") * F.col(f"strength_{r}")) / (F.col("_n") + F.col(f"strength_{r}"))
        for r in rules])
    return (counts.join(F.broadcast(between.select(*prior)))
            .select(host, shrunk.alias("host_rate"), (shrunk <= max_rate).alias("host_kept")))


def quality_verdicts(docs: DataFrame, host: str = "source", text: str = "text") -> DataFrame:
    """One row per document: its counts, ``base_failed`` and ``kept``.

    A document is kept when it passes the rules itself and its host's verdict
    is good. Empty and null texts have no words and fail; repeated rows are
    judged one by one; an empty table gives an empty result. Other columns of
    ``docs`` are not read."""
    measured = stored(measure(docs.select("doc_id", F.col(host).alias("host"), F.col(text).alias("text")))
                      .drop("text")
                      .withColumns({"too_short": F.col("n_words") < MIN_WORDS,
                                    "repetitive": F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words")}))
    hosts = host_verdicts(measured, "host", ["too_short", "repetitive"]).withColumnRenamed("host", "_host")
    failed = F.col("too_short") | F.col("repetitive")
    return (measured.join(hosts, F.col("host").eqNullSafe(F.col("_host")), "left")
            .withColumns({"base_failed": failed, "kept": ~failed & F.col("host_kept")})
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", "kept", "host", "host_rate"))


def host_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality verdict of every document, with its source as host."""
    return quality_verdicts(documents(spark, base))
