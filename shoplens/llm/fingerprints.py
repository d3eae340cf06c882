"""Document fingerprints by winnowing.

Hashes of all runs of five words are taken, and from every window of
consecutive hashes the least one is chosen (the rightmost of equal ones). Two
texts that share ``SHINGLE + WINDOW - 1`` words in a row therefore share a
chosen hash, and its position says where.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.corpus import bound, documents, words
from shoplens.session import stored

SHINGLE, WINDOW = 5, 4
#: Low bits that hold a position; a string can't have more words.
_POSITION_BITS = 30
#: Ids per group when documents are put next to their neighbours.
_BLOCK = 2048


def winnow(text: Column, shingle: int = SHINGLE, window: int = WINDOW) -> Column:
    """Array of (hash, position) in order of position.

    A text with fewer than ``shingle`` words is one shingle; without words the
    fingerprint is empty. Hashes are compared by their upper bits with the
    position in the lower ones, so that of equal hashes the rightmost is least."""
    most = (1 << _POSITION_BITS) - 1

    def hashes(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.greatest(F.size(w) - shingle, F.lit(0))),
                           lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(shingle)]))

    def chosen(h: Column) -> Column:
        keys = F.transform(h, lambda x, i: x.bitwiseAND(F.lit(~most)).bitwiseOR(most - i.cast("long")))
        least = bound(keys, lambda k: F.array_distinct(F.transform(
            F.sequence(F.lit(1), F.greatest(F.size(k) - (window - 1), F.lit(1))),
            lambda i: F.array_min(F.slice(k, i, window)))))
        return F.transform(least, lambda k: F.struct(
            F.get(h, (most - k.bitwiseAND(most)).cast("int")).alias("hash"),
            (most - k.bitwiseAND(most)).cast("int").alias("position")))

    none = F.array().cast("array<struct<hash:bigint,position:int>>")
    return bound(words(text), lambda w: F.when(F.size(w) == 0, none).otherwise(bound(hashes(w), chosen)))


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two fingerprints' hashes; 1 for two empty ones."""
    return F.coalesce(F.try_divide(F.size(F.array_intersect(a["hash"], b["hash"])),
                                   F.size(F.array_union(a["hash"], b["hash"]))), F.lit(1.0))


def as_text(fingerprint: Column) -> Column:
    """``hash@position`` entries joined by spaces."""
    return F.array_join(F.transform(fingerprint, lambda f: F.concat_ws(
        "@", F.lower(F.hex(f["hash"])), f["position"].cast("string"))), " ")


def fingerprints(docs: DataFrame) -> DataFrame:
    """Add ``fingerprint`` to documents; a null text counts as empty."""
    return docs.withColumn("fingerprint", winnow(F.col("text")))


def with_next(docs: DataFrame) -> DataFrame:
    """Add the ``next_text`` and ``next_fingerprint`` of the document with the
    next smaller id (after the least id: of the greatest).

    Texts are shuffled once, by block of ids. The first document of each block
    is also sent to the block before it, which needs it as the last one's next."""
    block = F.coalesce(F.floor(F.col("doc_id") / _BLOCK), F.lit(-(1 << 62)))
    own = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("block", block)
    firsts = own.groupBy("block").agg(F.max("doc_id").alias("first"))
    order = Window.orderBy(F.col("block").desc())  # one row per block
    firsts = stored(firsts.select("first", F.coalesce(
        F.lag("block").over(order), F.min("block").over(Window.partitionBy())).alias("before")))
    guests = (own.join(firsts, F.col("doc_id").eqNullSafe(F.col("first")))
              .dropDuplicates(["doc_id"])
              .select("doc_id", "text", F.col("before").alias("block"), F.lit(1).alias("guest")))
    placed = fingerprints(own.withColumn("guest", F.lit(0)).unionByName(guests).repartition("block"))
    following = Window.partitionBy("block").orderBy("guest", F.col("doc_id").desc_nulls_last(), "text")
    return (placed.withColumns({"next_text": F.lead("text").over(following),
                                "next_fingerprint": F.lead("fingerprint").over(following)})
            .where(F.col("guest") == 0).drop("guest", "block"))


def edit_resistance(spark: SparkSession, base: str) -> DataFrame:
    """How alike every document's fingerprint is to that of an edited copy and
    to that of its neighbour.

    In the edited copy, the last half of the characters is replaced by as many
    from the start of the next document."""
    pairs = with_next(documents(spark, base))
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), n - half),
                      F.substring(F.col("next_text"), F.lit(1), half))
    both = pairs.withColumn("edited", edited).withColumn("edited_fingerprint", winnow(F.col("edited")))
    mine, theirs = F.col("fingerprint"), F.col("edited_fingerprint")
    return both.select("doc_id", n.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
                       as_text(mine).alias("fingerprint"), as_text(theirs).alias("edited_fingerprint"),
                       likeness(mine, theirs).alias("near_edited"),
                       likeness(mine, F.col("next_fingerprint")).alias("near_next"))
