"""Mix sources to target weights.

Every source gets a target number of words. Within it, documents that repeat their
own words less are preferred: how often a document is expected to appear is in
proportion to its preference. The whole part of that is certain, and the rest is drawn by Pareto order sampling: documents are ranked by the odds of a random
number divided by the odds of their inclusion, and taken in that order until the
source's target is reached. The random number is a hash of the document's id, so
reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.corpus import WORD, bound, documents, words
from shoplens.session import stored

#: Weights of the sources in code-point order, repeating.
WEIGHTS = (3.0, 1.0, 2.0)
#: Words of the mix as a share of all words, and the most copies of a document.
SHARE, MAX_COPIES = 1.5, 2
#: Ranges of the rank in which sizes are summed to find where a source's target is reached.
RANGES = 4096


def n_words(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def variety(text: Column) -> Column:
    """From a half (one word over and over) to 1 (no word twice, or no words)."""
    share = bound(words(text), lambda w: F.try_divide(F.size(F.array_distinct(w)), F.size(w)))
    return (1 + F.coalesce(share, F.lit(1.0))) / 2


def source_targets(sized: DataFrame, weights=WEIGHTS, share: float = SHARE,
                   max_copies: int = MAX_COPIES) -> DataFrame:
    """(source, source_size, target): ``share`` of all words dealt by weight.

    No target exceeds ``max_copies`` times its source; what a full source can't
    take goes to the others by weight. With sources ordered by capacity per
    weight, the common level is the greatest of ``(words left after filling the
    earlier ones) / (weight from here on)``. One row per source is sorted here."""
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*map(F.lit, weights)), F.pmod(rank, F.lit(len(weights))))
    sources = sources.withColumns({"weight": weight, "cap": F.col("source_size") * float(max_copies)})
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) * share - (
        F.sum("cap").over(filling.rowsBetween(Window.unboundedPreceding, 0)) - F.col("cap"))
    levels = sources.withColumn("level", left / F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing)))
    level = F.max("level").over(everything)
    full = F.sum("cap").over(everything) <= F.sum("source_size").over(everything) * share
    return levels.select("source", "source_size",
                         F.when(full, F.col("cap")).otherwise(F.least("cap", level * F.col("weight"))).alias("target"))


def _levels(small: DataFrame, targets: DataFrame, max_copies: int) -> DataFrame:
    """Add ``level`` to the sources' targets: documents expected ``level * preference``
    times, but at most ``max_copies`` times, add up to the target.

    With preferences in falling order, it is the greatest of ``(target left after the
    earlier ones at most copies) / (preferred words from here on)``. A source has one row
    per hundredth of preference here."""
    classes = (small.groupBy(F.col("source").alias("_class"), "preference").agg(F.sum("size").alias("in_class"))
               .join(targets.select("source", "target"), F.col("source").eqNullSafe(F.col("_class"))))
    falling = Window.partitionBy("source").orderBy(F.desc("preference"))
    earlier = F.sum("in_class").over(falling) - F.col("in_class")
    onwards = F.sum(F.col("in_class") * F.col("preference")).over(falling.rowsBetween(0, Window.unboundedFollowing))
    levels = (classes.withColumn("at", F.try_divide(F.col("target") - max_copies * earlier, onwards))
              .groupBy(F.col("source").alias("_level")).agg(F.max("at").alias("level")))
    return targets.join(levels, F.col("source").eqNullSafe(F.col("_level"))).drop("_level")


def _ranked(sized: DataFrame, targets: DataFrame, seed: int, max_copies: int) -> DataFrame:
    """Join each row's source target and add certain copies and the rank of one more."""
    joined = sized.join(targets.withColumnRenamed("source", "_source"),
                        F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    expected = F.least(F.lit(float(max_copies)), F.coalesce(
        F.round(F.col("level") * F.col("preference"), 9), F.lit(0.0)))
    draw = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    chance = F.col("expected") - F.col("whole")
    inclusion, random = chance / (1 - chance), draw / (1 - draw)
    # odds ratio r as r / (1 + r): the same order, between 0 and 1
    rank = F.when(chance > 0, random / (random + inclusion))
    return (joined.withColumn("expected", expected).withColumn("whole", F.floor("expected").cast("long"))
            .withColumn("rank", rank).withColumn("range", F.floor(F.col("rank") * RANGES).cast("int")))


def mix(docs: DataFrame, size: Column, preference: Column | None = None, weights=WEIGHTS,
        share: float = SHARE, max_copies: int = MAX_COPIES, seed: int = 7) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies`` to documents.

    ``preference`` (0.01 to 1, read in hundredths; null counts as 1) makes some documents
    likelier than others of their source. Null sources form one source; rows of size 0 may be taken freely;
    equal ids get the same rank, so repeated rows at the cut are taken together;
    an empty table stays empty. Only ids, sources and sizes are shuffled: the
    cut is one row per source, joined back to the documents."""
    liking = F.lit(1.0) if preference is None else F.coalesce(
        F.least(F.lit(1.0), F.greatest(F.lit(0.01), F.round(preference.cast("double"), 2))), F.lit(1.0))
    small = stored(docs.select("doc_id", "source", size.alias("size"), liking.alias("preference")))
    targets = stored(source_targets(small, weights, share, max_copies))
    targets = stored(_levels(small, targets, max_copies))
    ranked = _ranked(small, targets, seed, max_copies)

    # Sum sizes by range of the rank, and find the range where the target is reached.
    certain = ranked.groupBy("source", "target").agg(F.sum(F.col("whole") * F.col("size")).alias("certain"))
    sums = ranked.where(F.col("rank").isNotNull()).groupBy("source", "range").agg(F.sum("size").alias("in_range"))
    upto = F.sum("in_range").over(Window.partitionBy("source").orderBy("range"))
    needs = certain.select(F.col("source").alias("_source"), (F.col("target") - F.col("certain")).alias("need"))
    reached = (sums.withColumn("upto", upto).join(needs, F.col("source").eqNullSafe(F.col("_source")))
               .where(F.col("upto") >= F.col("need"))
               .groupBy("_source")
               .agg(F.min("range").alias("cut_range"),
                    F.min_by(F.col("need") - F.col("upto") + F.col("in_range"), "range").alias("room")))
    # Only the rows of that range are put in order.
    before = F.sum("size").over(Window.partitionBy("source").orderBy("rank", "doc_id")
                                .rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    last = (ranked.join(reached, F.col("source").eqNullSafe(F.col("_source")) & (F.col("range") == F.col("cut_range")))
            .withColumn("before", before).where(F.col("before") + F.col("size") / 2 <= F.col("room"))
            .groupBy(F.col("source").alias("_last")).agg(F.max("rank").alias("cut_rank")))
    cuts = stored(targets.join(reached, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")
                  .join(last, F.col("source").eqNullSafe(F.col("_last")), "left").drop("_last"))

    keep = [c for c in docs.columns if c not in ("size", "source_size", "target", "copies")]
    own = docs.select(F.struct(*keep).alias("_row"), "doc_id", "source", size.alias("size"), liking.alias("preference"))
    drawn = F.col("rank").isNotNull() & F.when(
        F.col("cut_range").isNull(), True).otherwise(
        (F.col("range") < F.col("cut_range"))
        | ((F.col("range") == F.col("cut_range")) & (F.col("rank") <= F.coalesce("cut_rank", F.lit(-1.0)))))
    return (_ranked(own, cuts, seed, max_copies)
            .select("_row.*", "size", "source_size", "target",
                    (F.col("whole") + F.when(drawn, 1).otherwise(0)).alias("copies")))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents of the mix, each as often as it was taken."""
    boxed = docs.select(F.struct("*").alias("_doc"), "doc_id", "source", "text")
    return (mix(boxed, n_words(F.col("text")), variety(F.col("text"))).where(F.col("copies") > 0)
            .select("_doc", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
            .select("_doc.*"))


def source_mixture(spark: SparkSession, base: str) -> DataFrame:
    """Words that the mix takes of every document."""
    sized = stored(documents(spark, base).select("doc_id", "source", n_words(F.col("text")).alias("words"),
                                                  variety(F.col("text")).alias("variety")))
    return (mix(sized, F.col("words"), F.col("variety"))
            .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")))
