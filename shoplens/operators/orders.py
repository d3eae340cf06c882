"""Order reports: daily sums, mixes, bands, provinces, buyers, payments.

Inputs are the typed orders of ``shoplens.sources.change_feed`` (one row
per order id). Money is summed as DECIMAL(18,2) so the partitioning cannot
change a total, and cast to double only in the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.dates import strict_date, utc_date
from shoplens.operators.ranking import group_quantiles, value_ranks
from shoplens.session import stored
from shoplens.sources.change_feed import create_date

UNKNOWN = "unknown"


def amount_sum(col: str = "total_amount") -> F.Column:
    """Sum of non-null amounts, 0 when there are none, as double."""
    return F.coalesce(F.sum(col), F.lit(0)).cast("double")


def order_status_daily(current: DataFrame) -> DataFrame:
    """Per (create_date, current order_status): orders and amount."""
    dated = current.withColumn("create_date", create_date(F.col("create_time")))
    return (dated.where(F.col("create_date").isNotNull())
            .groupBy("create_date", "order_status")
            .agg(F.count(F.lit(1)).alias("orders"), amount_sum().alias("amount")))


def payment_mix(orders: DataFrame) -> DataFrame:
    """Per (create_date, payment_way): orders, amount and share of the
    day's amount (NULL when the day's amount is 0). Amounts stay decimal
    until the share is taken, so the result does not depend on the order
    in which partial sums are added."""
    per_way = (orders.groupBy("create_date", "payment_way")
               .agg(F.count(F.lit(1)).alias("orders"),
                    F.coalesce(F.sum("total_amount"), F.lit(0)).alias("_amount")))
    # A handful of rows per day: the per-day window is small.
    day_total = F.sum("_amount").over(Window.partitionBy("create_date"))
    share = F.when(day_total != 0, F.col("_amount").cast("double") / day_total.cast("double"))
    return per_way.select("create_date", "payment_way", "orders",
                          F.col("_amount").cast("double").alias("amount"),
                          share.cast("double").alias("share_of_amount"))


# Upper bounds of the order value bands and their labels, in order.
VALUE_BANDS = [(50, "<50"), (200, "50-199"), (1000, "200-999"), (5000, "1000-4999")]
TOP_BAND = ">=5000"


def value_band(amount: F.Column) -> F.Column:
    band = F.when(amount.isNull(), F.lit(None))
    for bound, label in VALUE_BANDS:
        band = band.when(amount < bound, F.lit(label))
    return band.otherwise(F.lit(TOP_BAND))


def order_value_bands(orders: DataFrame) -> DataFrame:
    """Per (create_date, value band): orders and amount."""
    priced = orders.where(F.col("total_amount").isNotNull())
    return (priced.groupBy("create_date", value_band(F.col("total_amount")).alias("band"))
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("total_amount").cast("double").alias("amount")))


def province_sales(orders: DataFrame, provinces: DataFrame, date: str) -> DataFrame:
    """Orders and amount per province_id (as sent) on ``date``, with the
    province's name where the id, read as an integer, is known."""
    day = (orders.where(F.col("create_date") == date)
           .groupBy("province_id")
           .agg(F.count(F.lit(1)).alias("orders"), amount_sum().alias("amount")))
    # The province dimension is a fixed list of a few dozen rows.
    names = F.broadcast(provinces.select(F.col("province_id").alias("pid"),
                                         F.col("name").alias("province_name")))
    return (day.join(names, F.trim(day["province_id"]).try_cast("bigint") == names["pid"], "left")
            .select("province_id", "province_name", "orders", "amount"))


def region_sales_rollup(orders: DataFrame, provinces: DataFrame) -> DataFrame:
    """Order amount by (region, province, day) rolled up to (region,
    province), (region) and the grand total; ``level`` counts the columns
    kept (3 to 0)."""
    dims = F.broadcast(provinces.select(F.col("province_id").alias("pid"), "region",
                                        F.col("name").alias("province")))
    placed = (orders.join(dims, F.trim(orders["province_id"]).try_cast("bigint") == dims["pid"], "left")
              .select(F.coalesce("region", F.lit(UNKNOWN)).alias("region"),
                      F.coalesce("province", F.lit(UNKNOWN)).alias("province"),
                      "create_date", "total_amount"))
    rolled = placed.rollup("region", "province", "create_date").agg(
        F.count(F.lit(1)).alias("orders"), amount_sum().alias("amount"),
        F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 0, 3).when(F.col("_gid") == 1, 2)
             .when(F.col("_gid") == 3, 1).otherwise(0))
    return rolled.select(level.cast("int").alias("level"), "region", "province",
                         "create_date", "orders", "amount")


def order_line_pairs(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Full outer pairing of orders and lines on order id: matched,
    order_only or line_only. Lines without an order id stay out of the join,
    which would send them all to one task."""
    o = orders.select(F.col("id").alias("order_id_of_order"))
    ln = lines.select(F.col("id").alias("order_detail_id"), F.col("order_id").alias("line_order_id"))
    keyed = ln.where(F.col("line_order_id").isNotNull())
    paired = o.join(keyed, F.col("order_id_of_order") == F.col("line_order_id"), "full_outer")
    paired = paired.unionByName(ln.where(F.col("line_order_id").isNull()), allowMissingColumns=True)
    kind = (F.when(F.col("order_detail_id").isNull(), "order_only")
            .when(F.col("order_id_of_order").isNull(), "line_only").otherwise("matched"))
    return paired.select("order_id_of_order", "order_detail_id", "line_order_id", kind.alias("kind"))


def line_amount(lines: DataFrame) -> F.Column:
    price = F.col("order_price").try_cast("decimal(18,2)")
    qty = F.col("sku_num").try_cast("decimal(18,4)")
    return price * qty


def order_line_reconciliation(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per order with at least one line: lines, their amount, the stated
    total and the difference."""
    per_order = (lines.where(F.col("order_id").isNotNull())
                 .groupBy("order_id")
                 .agg(F.count(F.lit(1)).alias("lines"),
                      F.coalesce(F.sum(line_amount(lines)), F.lit(0)).alias("lines_amount")))
    joined = per_order.join(orders.select(F.col("id").alias("order_id"), "total_amount"), "order_id")
    return joined.select(
        "order_id", "lines", F.col("lines_amount").cast("double").alias("lines_amount"),
        F.col("total_amount").cast("double").alias("total_amount"),
        (F.col("total_amount") - F.col("lines_amount")).cast("double").alias("difference"))


def payment_latency(order_changes: DataFrame) -> DataFrame:
    """Per UTC day of the insert: paid orders and the 50th and 90th
    percentile (nearest rank) of seconds from insert to first payment."""
    created = (order_changes.where((F.col("event_type") == "INSERT") & F.col("id").isNotNull())
               .groupBy("id").agg(F.min("executed_at").alias("created_at")))
    paid = (order_changes.where((F.col("event_type") == "UPDATE") & (F.col("order_status") == "1002")
                                & F.col("id").isNotNull())
            .groupBy("id").agg(F.min_by("executed_at", F.struct("executed_at", "change_id"))
                               .alias("paid_at")))
    latency = created.join(paid, "id").select(
        utc_date(F.col("created_at")).alias("create_date"),
        ((F.unix_micros("paid_at") - F.unix_micros("created_at")) / F.lit(1e6)).alias("seconds"))
    stats = group_quantiles(latency, "create_date", "seconds", {"p50_seconds": 0.5, "p90_seconds": 0.9})
    return stats.select("create_date", F.col("_count").alias("paid_orders"),
                        F.col("p50_seconds").cast("double"), F.col("p90_seconds").cast("double"))


def repeat_buyers(orders: DataFrame) -> DataFrame:
    """Buyers with two or more orders: count, spend, first and last order."""
    per_user = (orders.where(F.col("user_id").isNotNull()).groupBy("user_id")
                .agg(F.count(F.lit(1)).alias("orders"),
                     F.sum("total_amount").cast("double").alias("amount"),
                     F.min("create_time").alias("first_order"),
                     F.max("create_time").alias("last_order")))
    return per_user.where(F.col("orders") >= 2)


def rfm_values(orders: DataFrame, as_of: str) -> DataFrame:
    """Per buyer: recency_days, frequency, monetary."""
    return (orders.where(F.col("user_id").isNotNull()).groupBy("user_id")
            .agg(F.datediff(F.to_date(F.lit(as_of)), F.max(strict_date(F.col("create_date")))).alias("recency_days"),
                 F.count(F.lit(1)).alias("frequency"),
                 F.sum("total_amount").cast("double").alias("monetary")))


def buyer_rfm(orders: DataFrame, as_of: str) -> DataFrame:
    """RFM values with quintile scores 1 to 5 (5 best): score =
    1 + floor(5 (rank - 1) / buyers), ranks counted from worst to best
    with ties taking the lowest rank.

    The per-buyer values are materialised once in the checkpoint folder;
    the three ranks are each computed from them and joined back."""
    values = stored(rfm_values(orders, as_of).withColumn("_r_key", -F.col("recency_days")))
    buyers = values.agg(F.count(F.lit(1))).scalar()

    def score(measure: str) -> DataFrame:
        ranks = value_ranks(values, measure)
        return ranks.select(F.col("_value").alias(measure), F.col("_rank").alias(f"_{measure}_rank"))

    # Worst first: largest recency, smallest frequency, smallest spend. A
    # buyer with no known spend ranks first, as NULL sorts first.
    ranked = (values.join(score("_r_key"), "_r_key", "left")
              .join(score("frequency"), "frequency", "left")
              .join(score("monetary"), "monetary", "left"))

    def quintile(rank: str) -> F.Column:
        r = F.coalesce(F.col(rank), F.lit(1))
        return (F.lit(1) + F.floor(F.lit(5) * (r - 1) / buyers)).cast("int")

    return ranked.select("user_id", F.col("recency_days").cast("int").alias("recency_days"),
                         "frequency", "monetary", quintile("__r_key_rank").alias("r_score"),
                         quintile("_frequency_rank").alias("f_score"),
                         quintile("_monetary_rank").alias("m_score"))


def user_level_revenue(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Per (create_date, buyer's user_level or 'unknown'): orders, amount."""
    levels = users.select(F.col("id").alias("user_id"), "user_level")
    joined = orders.join(levels, "user_id", "left")
    return (joined.groupBy("create_date",
                           F.coalesce("user_level", F.lit(UNKNOWN)).alias("user_level"))
            .agg(F.count(F.lit(1)).alias("orders"), amount_sum().alias("amount")))


def hourly_order_amounts(orders: DataFrame) -> DataFrame:
    """Per (create_date, create_hour): distinct orders and amount."""
    return (orders.groupBy("create_date", "create_hour")
            .agg(F.countDistinct("id").alias("orders"),
                 amount_sum().alias("amount")))


def current_state(changes: DataFrame, columns: list[str]) -> DataFrame:
    """Apply inserts, updates and deletes in (executed_at, change_id,
    row_no) order: one row per id whose last change is not a DELETE, with
    that image's ``columns`` and ``last_change_id``."""
    version = F.struct("executed_at", "change_id", "row_no")
    payload = F.struct(F.col("event_type"), F.col("change_id").alias("last_change_id"),
                       *[F.col(c) for c in columns])
    last = (changes.where(F.col("id").isNotNull()).groupBy("id")
            .agg(F.max_by(payload, version).alias("s")))
    return (last.where(F.col("s.event_type") != "DELETE")
            .select("id", *[F.col(f"s.{c}").alias(c) for c in columns], "s.last_change_id"))


# The first time of each of these is kept per order.
STEPS = ["created_at", "paid_at", "shipped_at", "cancelled_at"]


def lifecycle_parts(changes: DataFrame) -> DataFrame:
    """What some changes tell about each order: the first time of each step and the
    ``last`` change. Parts of the same order can be merged in any order."""
    image = F.col("event_type") != "DELETE"

    def first(when: F.Column, name: str) -> F.Column:
        return F.min(F.when(when, F.col("executed_at"))).alias(name)

    return changes.where(F.col("id").isNotNull()).groupBy("id").agg(
        first(F.col("event_type") == "INSERT", "created_at"),
        *[first(image & (F.col("order_status") == code), name) for code, name in zip(("1002", "1004", "1003"), STEPS[1:])],
        F.max(F.struct("executed_at", "change_id", "row_no", "order_status", "event_type")).alias("last"))


def merged_lifecycle(parts: DataFrame) -> DataFrame:
    """One part per order. The same part twice changes nothing."""
    return parts.groupBy("id").agg(*[F.min(c).alias(c) for c in STEPS], F.max("last").alias("last"))


def lifecycle(parts: DataFrame) -> DataFrame:
    """One row per order from its merged parts: its last status, when it was first
    created, paid, shipped and cancelled, and deleted if that came last. Times are those
    at which the database logged the changes; NULL for what never happened."""
    deleted = F.when(F.col("last.event_type") == "DELETE", F.col("last.executed_at"))
    return parts.select("id", "last.order_status", *STEPS, deleted.alias("deleted_at"))


def order_lifecycle(changes: DataFrame) -> DataFrame:
    """The life of every order, from all of its changes (see ``lifecycle``)."""
    return lifecycle(lifecycle_parts(changes))


def hourly_forecast(hourly: DataFrame) -> DataFrame:
    """Next day's order amount per hour: the mean of the same hour over all
    days with orders (an hour without orders counts as 0), with the lowest
    and highest.

    ``hourly`` is (create_date, create_hour, amount); impossible dates are
    left out."""
    hourly = hourly.where(strict_date(F.col("create_date")).isNotNull())
    last_day = hourly.agg(F.max("create_date")).scalar()
    days = hourly.select("create_date").distinct()
    grid = days.select("create_date", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("h")).select(
        "create_date", F.lpad(F.col("h").cast("string"), 2, "0").alias("create_hour"))
    filled = (grid.join(hourly, ["create_date", "create_hour"], "left")
              .select("create_date", "create_hour",
                      F.coalesce(F.col("amount"), F.lit(0.0)).alias("amount")))
    return (filled.groupBy("create_hour")
            .agg(F.avg("amount").alias("forecast_amount"), F.min("amount").alias("low"),
                 F.max("amount").alias("high"), F.countDistinct("create_date").alias("history_days"))
            .select(F.date_add(F.to_date(last_day), 1).cast("string").alias("forecast_date"),
                    F.col("create_hour").alias("hour"), "forecast_amount", "low", "high",
                    "history_days"))
