"""Exact ranks over a whole table without sorting it in one task.

``rank()`` over an unpartitioned window moves every row to a single task.
Here ranks are built from counts instead:

1. rows are counted per distinct value (a partial aggregate, so a value
   held by a third of the rows costs one row per task);
2. the distinct values are cut into ranges of about equal size, whatever their
   distribution, and stored, so that later steps see the same ranges;
3. a window inside each range gives the rows of smaller values in it, and a
   window over one total per range gives the rows of all earlier ranges;
4. rank = 1 + rows with a smaller value, joined back by value.

NULL sorts first. Equal values share the lowest rank, as ``rank()`` does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.session import stored


def _in_ranges(counts: DataFrame, *order: str) -> DataFrame:
    """Store ``counts`` in ranges by ``order``, numbered upwards in ``_b``."""
    return stored(counts.repartitionByRange(*order).withColumn("_b", F.spark_partition_id()))


def value_ranks(df: DataFrame, value: str) -> DataFrame:
    """(_value, _rank) for every distinct non-null value of a column."""
    v = F.col(value)
    placed = _in_ranges(df.groupBy(value).agg(F.count(F.lit(1)).alias("_c")), value)
    nulls = placed.where(v.isNull()).agg(F.coalesce(F.sum("_c"), F.lit(0))).scalar()
    placed = placed.where(v.isNotNull())
    before_in_range = F.coalesce(F.sum("_c").over(
        Window.partitionBy("_b").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    within = placed.select(value, "_b", before_in_range.alias("_before"))
    totals = placed.groupBy("_b").agg(F.sum("_c").alias("_n"))
    # One row per shuffle partition: the running total over ranges is small.
    offsets = totals.select("_b", F.coalesce(F.sum("_n").over(
        Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    return within.join(F.broadcast(offsets), "_b").select(
        F.col(value).alias("_value"),
        (F.lit(1) + nulls + F.col("_off") + F.col("_before")).cast("long").alias("_rank"))


def global_rank(df: DataFrame, value: str, rank_name: str) -> DataFrame:
    """Add ``rank_name``: 1 + the number of rows with a smaller ``value``
    (ascending, NULLs first)."""
    ranks = value_ranks(df, value)
    joined = df.join(ranks, df[value] == ranks["_value"], "left").drop("_value")
    return joined.withColumn(rank_name, F.coalesce(F.col("_rank"), F.lit(1)).cast("long")).drop("_rank")


def group_quantiles(df: DataFrame, group: str, value: str, fractions: dict[str, float]) -> DataFrame:
    """Per ``group``: the row count (``_count``) and, for each name -> p,
    the smallest non-null ``value`` with at least a fraction p of the
    group's values at or below it (the nearest-rank percentile).

    Values are counted per (group, value), cut into ranges, and ranked with a
    window per (group, range) plus running totals over one row per range, so a
    group holding a third of all rows is still spread over many tasks."""
    v = F.col(value)
    placed = _in_ranges(df.where(v.isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("_c")), group, value)
    upto_in_range = F.sum("_c").over(
        Window.partitionBy(group, "_b").orderBy(value).rowsBetween(Window.unboundedPreceding, 0))
    within = placed.select(group, "_b", value, upto_in_range.alias("_upto"))
    totals = placed.groupBy(group, "_b").agg(F.sum("_c").alias("_n"))
    offsets = totals.select(
        group, "_b", F.sum("_n").over(Window.partitionBy(group)).alias("_count"),
        F.coalesce(F.sum("_n").over(Window.partitionBy(group).orderBy("_b").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    cumulative = within.join(offsets, [group, "_b"]).withColumn("_cum", F.col("_off") + F.col("_upto"))
    picks = [F.min(F.when(F.col("_cum") >= F.ceil(F.col("_count") * p), v)).alias(name)
             for name, p in fractions.items()]
    return cumulative.groupBy(group).agg(F.first("_count").alias("_count"), *picks)
