"""Rings of accounts and devices linked by shared use.

The graph joins a device and an account whenever a post carries both; a ring is
one of its connected components, named by its least device.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.components import components


def edges(activity: DataFrame) -> DataFrame:
    """Distinct (mid, uid) pairs of posts with an account."""
    return activity.where(F.col("uid").isNotNull()).select("mid", "uid").distinct()


def account_device_rings(activity: DataFrame) -> DataFrame:
    """One row per device and per account: kind, node, ring_id, and the
    number of devices and accounts in its ring."""
    # "device" sorts after "account", so devices get the lower mark here: the
    # least node of every component is then its least device.
    links = edges(activity).select(F.struct(F.lit(0).alias("side"), F.col("mid").cast("string").alias("name")).alias("a"),
                                   F.struct(F.lit(1).alias("side"), F.col("uid").cast("string").alias("name")).alias("b"))
    nodes = components(links).select(
        F.when(F.col("node.side") == 0, "device").otherwise("account").alias("kind"),
        F.col("node.name").alias("node"), F.col("component.name").alias("ring_id"))
    sizes = nodes.groupBy("ring_id").agg(
        F.count_if(F.col("kind") == "device").alias("ring_devices"),
        F.count_if(F.col("kind") == "account").alias("ring_accounts"))
    return nodes.join(sizes, "ring_id").select("kind", "node", "ring_id", "ring_devices", "ring_accounts")
