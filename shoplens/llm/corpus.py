"""What the corpus operators share: the documents table and its words."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.session import stored
from shoplens.sources.tables import read_table

#: A word: a run of anything but space, tab, newline, VT, FF and CR.
WORD = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "documents")


def words(text: Column) -> Column:
    """The words of a text in order; none for a null text."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def remainder(doc_id: Column, parts: int) -> Column:
    """crc32 of the id written as text, modulo ``parts``; null ids count as ''."""
    return F.pmod(F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")), F.lit(parts))


def bound(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the
    body (or a lambda inside it) refers to it."""
    return F.transform(F.array(value), body)[0]


def slices(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The batches in smaller parts, so that a worker holds results for few texts.
    Workers live on after a task, so what it no longer needs is given back."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
        del batch
        pa.default_memory_pool().release_unused()


def sent_if_small(df: DataFrame, rows: int = 1_000_000, size: Column | None = None) -> DataFrame:
    """``df``, written, to be sent to every task when it has at most ``rows`` rows;
    beyond that, it is joined by a shuffle. ``size`` tells how many a row counts for."""
    df = stored(df)
    counted = df.agg(F.coalesce(F.sum(F.lit(1) if size is None else size), F.lit(0))).first()[0]
    return F.broadcast(df) if counted <= rows else df
