"""User profiles over time, and the removal of deleted users' data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PROFILE = ["login_name", "user_level", "birthday", "gender"]
# What an order tells about its buyer.
PERSONAL = ["user_id", "consignee", "consignee_tel", "delivery_address"]


def user_versions(changes: DataFrame) -> DataFrame:
    """Every change to a user with the time from which it held up to, not including, the
    user's next one (NULL while it still holds). ``version`` counts a user's profiles
    from 1. Deletes end a profile, but are none: ``profile`` is false."""
    order = Window.partitionBy("id").orderBy("executed_at", "change_id", "row_no")
    profile = F.col("event_type") != "DELETE"
    return (changes.where(F.col("id").isNotNull())
            .select("id", "change_id", "row_no", "executed_at", "event_type", profile.alias("profile"),
                    F.count(F.when(profile, 1)).over(order).alias("version"),
                    F.lead("executed_at").over(order).alias("valid_to"), *PROFILE))


def profiles(versions: DataFrame) -> DataFrame:
    """The profiles among ``user_versions``."""
    return versions.where("profile").select("id", "version", F.col("executed_at").alias("valid_from"), "valid_to", *PROFILE)


def user_history(changes: DataFrame) -> DataFrame:
    """Every profile of each user with the time it was valid."""
    return profiles(user_versions(changes))


def deleted_users(changes: DataFrame) -> DataFrame:
    """Ids of users whose last change is a DELETE."""
    version = F.struct("executed_at", "change_id", "row_no")
    return (changes.where(F.col("id").isNotNull()).groupBy("id")
            .agg(F.max_by("event_type", version).alias("last")).where(F.col("last") == "DELETE").select("id"))


def erase_buyers(orders: DataFrame, deleted: DataFrame) -> DataFrame:
    """``orders`` with ``erased``, and without personal data where it is true: where
    the buyer is one of ``deleted``. Amounts, dates and provinces stay."""
    gone = deleted.select(F.col("id").alias("_gone"))
    marked = orders.join(gone, F.col("user_id") == F.col("_gone"), "left").withColumn("erased", F.col("_gone").isNotNull())
    return marked.withColumns({c: F.when(~F.col("erased"), F.col(c)) for c in PERSONAL}).drop("_gone")
