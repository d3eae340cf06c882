"""Event reports: volumes, navigation, item funnels and top items.

Distinct counts are planned by Spark as two-level aggregates keyed by the
distinct value, so a hot device or item never lands in a single task.
Top-k per day uses ``row_number() <= k``, which Spark plans with a partial
per-task group limit before the shuffle, so only k rows per day and task
are exchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

COUPON = "coupon"
CLICK = "clickItem"
CART = "addCart"
FAVOR = "addFavor"


def hourly_event_counts(events: DataFrame) -> DataFrame:
    """Per (log_date, log_hour, evid): events and distinct devices."""
    return (events.groupBy("log_date", "log_hour", "evid")
            .agg(F.count(F.lit(1)).alias("events"), F.countDistinct("mid").alias("devices")))


def page_transitions(events: DataFrame) -> DataFrame:
    """Per (pgid, npgid) with both set: events and distinct devices."""
    return (events.where(F.col("pgid").isNotNull() & F.col("npgid").isNotNull())
            .groupBy("pgid", "npgid")
            .agg(F.count(F.lit(1)).alias("transitions"), F.countDistinct("mid").alias("devices")))


def item_funnel(events: DataFrame) -> DataFrame:
    """Per item: devices that clicked, carted, favoured and took a coupon,
    and the share of clicking devices that also carted."""
    def did(evid: str) -> F.Column:
        return F.max(F.when(F.col("evid") == evid, 1).otherwise(0))

    per_device = (events.where(F.col("itemid").isNotNull())
                  .groupBy("itemid", "mid")
                  .agg(did(CLICK).alias("c"), did(CART).alias("k"),
                       did(FAVOR).alias("f"), did(COUPON).alias("p")))
    per_item = per_device.groupBy("itemid").agg(
        F.sum("c").alias("clicked"), F.sum("k").alias("carted"),
        F.sum("f").alias("favoured"), F.sum("p").alias("couponed"),
        F.sum(F.col("c") * F.col("k")).alias("both"))
    return per_item.select(
        "itemid", *[F.col(c).cast("long").alias(c) for c in ("clicked", "carted", "favoured", "couponed")],
        F.when(F.col("clicked") > 0, F.col("both") / F.col("clicked")).cast("double").alias("cart_rate"))


def top_per_day(scored: DataFrame, day: str, order: list, k: int,
                rank_name: str = "rank") -> DataFrame:
    """Rows ranked 1..k per ``day`` by ``order`` (a total order)."""
    rank = F.row_number().over(Window.partitionBy(day).orderBy(*order))
    return (scored.select("*", rank.alias(rank_name)).where(F.col(rank_name) <= k)
            .withColumn(rank_name, F.col(rank_name).cast("int")))


def top_coupon_items(events: DataFrame, k: int = 10) -> DataFrame:
    """Per day, the k items whose coupons the most distinct accounts took."""
    per_item = (events.where((F.col("evid") == COUPON) & F.col("itemid").isNotNull())
                .groupBy("log_date", "itemid")
                .agg(F.countDistinct("uid").alias("accounts"), F.count(F.lit(1)).alias("coupons")))
    ranked = top_per_day(per_item, "log_date",
                         [F.desc("accounts"), F.desc("coupons"), F.asc("itemid")], k)
    return ranked.select("log_date", "rank", "itemid", "accounts", "coupons")


def top_items(events: DataFrame, k: int = 20) -> DataFrame:
    """Per day, the k items with the most events, with their counts.

    Counts are exact: map-side partial counting already bounds the shuffle
    by the number of distinct (day, item) pairs per task, so an exact count
    costs no more than a sketch and has no error."""
    per_item = (events.where(F.col("itemid").isNotNull())
                .groupBy("log_date", "itemid").agg(F.count(F.lit(1)).alias("events_estimate")))
    ranked = top_per_day(per_item, "log_date", [F.desc("events_estimate"), F.asc("itemid")], k)
    return ranked.select("log_date", "itemid", "events_estimate")


def coupon_abuse_daily(events: DataFrame, min_accounts: int = 3) -> DataFrame:
    """Per (mid, log_date) with a coupon event: coupons, distinct coupon
    accounts, product clicks, and a flag for many accounts and no clicks."""
    coupon = F.col("evid") == COUPON
    daily = (events.groupBy("mid", "log_date")
             .agg(F.count(F.when(coupon, 1)).alias("coupons"),
                  F.countDistinct(F.when(coupon, F.col("uid"))).alias("accounts"),
                  F.count(F.when(F.col("evid") == CLICK, 1)).alias("clicks")))
    return (daily.where(F.col("coupons") > 0)
            .withColumn("flagged", (F.col("accounts") >= min_accounts) & (F.col("clicks") == 0)))
