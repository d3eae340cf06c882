"""Items to show an account next.

Items are ordered by how many accounts have used them, and each account gets the
first ones that it has not used itself. An account that has used n items finds its
``size`` new ones among the first n + size, so only these are looked at.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.ranking import value_ranks


def unused_items(events: DataFrame, size: int = 10) -> DataFrame:
    """(uid, rank, itemid): up to ``size`` items per account, best first. Items used by
    equally many accounts come in the order of their ids."""
    used = events.where(F.col("uid").isNotNull() & F.col("itemid").isNotNull()).select("uid", "itemid").distinct()
    accounts = -F.count(F.lit(1))
    items = used.groupBy("itemid").agg(accounts.alias("_n")).select(F.struct("_n", "itemid").alias("_order"))
    places = value_ranks(items, "_order").select(F.col("_value.itemid").alias("itemid"), F.col("_rank").alias("_place"))
    reach = used.groupBy("uid").agg((F.count(F.lit(1)) + size).alias("_reach"))
    offers = (reach.select("uid", F.explode(F.sequence(F.lit(1).cast("long"), "_reach")).alias("_place"))
              .join(places, "_place").join(used, ["uid", "itemid"], "left_anti"))
    rank = F.row_number().over(Window.partitionBy("uid").orderBy("_place"))
    return offers.withColumn("rank", rank).where(F.col("rank") <= size).select("uid", "rank", "itemid")
