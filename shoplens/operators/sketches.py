"""Cheap estimates with stated error bounds, for screening at scale.

Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``): a
fixed-size sketch per group, merged map side, so a device with a third of
all posts costs one sketch per task. Quantiles use Spark's
Greenwald-Khanna based ``percentile_approx``, which returns values that
occur in the data, with rank error ``1 / accuracy``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the daily device estimate: 2% is four
# standard deviations away.
DAU_RSD = 0.005
# Per device and day: 5% is two and a half standard deviations; small
# counts are counted almost exactly by the sketch's sparse mode.
ACCOUNTS_RSD = 0.02


def approx_dau(startups: DataFrame, rsd: float = DAU_RSD) -> DataFrame:
    """Per log_date: estimated distinct devices."""
    return (startups.groupBy("log_date")
            .agg(F.approx_count_distinct("mid", rsd).alias("devices_estimate")))


def approx_accounts_per_device(activity: DataFrame, rsd: float = ACCOUNTS_RSD) -> DataFrame:
    """Per (mid, log_date): estimated distinct non-null accounts."""
    return (activity.groupBy("mid", "log_date")
            .agg(F.approx_count_distinct("uid", rsd).alias("accounts_estimate")))


def amount_quantiles(orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per create_date: exact order count and approximate 50th, 90th and
    99th percentile of total_amount."""
    amounts = orders.where(F.col("total_amount").isNotNull() & F.col("create_date").isNotNull())
    q = F.percentile_approx(F.col("total_amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (amounts.groupBy("create_date")
            .agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
            .select("create_date", "orders", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))
