"""Sale rows: order lines joined with their order and their buyer.

A line matches the order whose id equals its order_id when the two arrived
at most ``within`` seconds apart, which is what a streaming join with a
300 s buffer on both sides produces. The buyer's profile is the last
inserted image of that user that had arrived by the later of the two
arrivals: an as-of lookup, done as an equi-join on user id followed by a
partial ``max_by`` per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.dates import completed_years, strict_date, utc_date
from shoplens.operators.engagement import top_per_day

SALE_COLUMNS = ["order_detail_id", "order_id", "order_status", "create_time", "user_id",
                "sku_id", "user_gender", "user_age", "user_level", "sku_price", "sku_name", "dt"]


def user_age(birthday: F.Column, as_of: F.Column) -> F.Column:
    """Completed years from a valid yyyy-MM-dd birthday to ``as_of`` (a
    DATE); NULL for a bad birthday, one after ``as_of``, or no ``as_of``."""
    return completed_years(strict_date(birthday), as_of)


def join_order_lines(lines: DataFrame, orders: DataFrame, within_s: int = 300) -> DataFrame:
    """Each line with its order when they arrived within ``within_s`` of
    each other; order fields NULL otherwise. Columns: the line's id,
    order_id, sku_id, sku_name, order_price, sku_num, arrived_at, and the
    order's order_status, create_time, user_id, create_date and arrival
    (``order_arrived_at``)."""
    ln = lines.select("id", "order_id", "sku_id", "sku_name", "order_price", "sku_num", "arrived_at")
    o = orders.select(F.col("id").alias("o_id"), "order_status", "create_time", "user_id",
                      "create_date", F.col("arrived_at").alias("order_arrived_at"))
    near = F.abs(F.unix_micros(ln["arrived_at"]) - F.unix_micros(o["order_arrived_at"])) <= within_s * 1_000_000
    return ln.join(o, (ln["order_id"] == o["o_id"]) & near, "left").drop("o_id")


def enrich_with_users(joined: DataFrame, user_images: DataFrame) -> DataFrame:
    """Add user_gender, user_level and birthday of the buyer as known when
    the later of line and order arrived."""
    u = user_images.select(F.col("id").alias("u_id"), F.col("arrived_at").alias("u_arrived"),
                           F.col("change_id").alias("u_change"), F.col("row_no").alias("u_row"),
                           "gender", "user_level", "birthday")
    seen_by = F.greatest(F.col("arrived_at"), F.col("order_arrived_at"))
    cand = joined.join(u, (joined["user_id"] == u["u_id"]) & (u["u_arrived"] <= seen_by), "left")
    rest = [c for c in joined.columns if c != "id"]
    best = F.max_by(F.struct("gender", "user_level", "birthday"),
                    F.struct("u_arrived", "u_change", "u_row"))
    # Line ids are unique, so every candidate row of a line carries the
    # same line and order fields.
    return (cand.groupBy("id").agg(F.any_value(F.struct(*rest)).alias("l"), best.alias("u"))
            .select("id", *[F.col(f"l.{c}").alias(c) for c in rest],
                    F.col("u.gender").alias("user_gender"),
                    F.col("u.user_level").alias("user_level"), F.col("u.birthday").alias("birthday")))


def project_sales(enriched: DataFrame) -> DataFrame:
    """The 12 columns of a sale row, plus the line's ``arrived_at``."""
    dt = F.col("create_date")
    return enriched.select(
        F.col("id").alias("order_detail_id"), "order_id", "order_status", "create_time",
        "user_id", "sku_id", "user_gender",
        user_age(F.col("birthday"), strict_date(dt)).alias("user_age"),
        "user_level", F.col("order_price").try_cast("double").alias("sku_price"),
        "sku_name", dt.alias("dt"), "arrived_at", "sku_num", "order_price")


def sale_details(lines: DataFrame, orders: DataFrame, user_images: DataFrame,
                 within_s: int = 300) -> DataFrame:
    """One sale row per line (SALE_COLUMNS, plus the line's arrived_at,
    sku_num and order_price as sent)."""
    return project_sales(enrich_with_users(join_order_lines(lines, orders, within_s), user_images))


def user_ages(users: DataFrame, as_of: str) -> DataFrame:
    """Per user: id, birthday and age in completed years at ``as_of``."""
    return users.select("id", "birthday", user_age(F.col("birthday"), F.to_date(F.lit(as_of))).alias("age"))


def age_band(age: F.Column) -> F.Column:
    return (F.when(age.isNull(), "unknown").when(age < 20, "under_20")
            .when(age <= 29, "20_29").otherwise("30_plus"))


def sales_by_age_gender(sales: DataFrame) -> DataFrame:
    """Per (dt, age band, gender): sale lines and amount."""
    gender = F.when(F.col("user_gender").isin("F", "M"), F.col("user_gender")).otherwise("unknown")
    return (sales.where(F.col("dt").isNotNull())
            .groupBy("dt", age_band(F.col("user_age")).alias("age_band"), gender.alias("gender"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 # Summed as decimal of the price text, so partitioning
                 # cannot change the total.
                 F.coalesce(F.sum(F.when(F.col("sku_price").isNotNull(),
                                         F.col("order_price").try_cast("decimal(22,6)"))),
                            F.lit(0)).cast("double").alias("amount")))


def sale_rows_daily(sales: DataFrame) -> DataFrame:
    """Health of the join per day: matched lines, unmatched lines (dated by
    arrival) and matched lines without a user."""
    day = F.coalesce(F.col("dt"), utc_date(F.col("arrived_at")))
    no_user = F.col("user_level").isNull() & F.col("user_gender").isNull() & F.col("user_age").isNull()
    return (sales.groupBy(day.alias("day"))
            .agg(F.count(F.when(F.col("dt").isNotNull(), 1)).alias("matched"),
                 F.count(F.when(F.col("dt").isNull(), 1)).alias("unmatched"),
                 F.count(F.when(F.col("dt").isNotNull() & no_user, 1)).alias("without_user")))


def sku_revenue_ranking(sales: DataFrame, k: int = 20) -> DataFrame:
    """Per dt: the k products with the highest line revenue."""
    qty = F.col("sku_num").try_cast("decimal(18,4)")
    price = F.col("order_price").try_cast("decimal(22,6)")
    priced = sales.where(F.col("dt").isNotNull() & qty.isNotNull() & price.isNotNull())
    per_sku = (priced.groupBy("dt", "sku_id")
               .agg(F.sum(price * qty).alias("revenue"), F.count(F.lit(1)).alias("lines"),
                    F.sum(qty).cast("long").alias("units")))
    ranked = top_per_day(per_sku, "dt", [F.desc("revenue"), F.asc("sku_id")], k)
    return ranked.select("dt", "rank", "sku_id", F.col("revenue").cast("double").alias("revenue"),
                         "lines", "units")


def orphan_lines(lines: DataFrame, order_ids: DataFrame) -> DataFrame:
    """Lines whose order_id is NULL or names no order in the feed."""
    known = order_ids.select(F.col("id").alias("order_id")).where(F.col("order_id").isNotNull()).distinct()
    return (lines.join(known, "order_id", "left_anti")
            .select(F.col("id").alias("order_detail_id"), "order_id", "sku_id", "arrived_at"))


def sku_pairs(lines: DataFrame, min_orders: int = 5) -> DataFrame:
    """Pairs of products found together in at least ``min_orders`` orders.

    Products in fewer orders can't be in such a pair and go first; the rest is
    joined with itself by order and counted with partial aggregation."""
    items = (lines.where(F.col("order_id").isNotNull() & F.col("sku_id").isNotNull())
             .select("order_id", "sku_id").distinct())
    support = items.groupBy("sku_id").agg(F.count(F.lit(1)).alias("support")).where(F.col("support") >= min_orders)
    common = items.join(support, "sku_id")
    a = common.select("order_id", F.col("sku_id").alias("sku_a"), F.col("support").alias("support_a"))
    b = common.select("order_id", F.col("sku_id").alias("sku_b"), F.col("support").alias("support_b"))
    return (a.join(b, "order_id").where(F.col("sku_a") < F.col("sku_b"))
            .groupBy("sku_a", "sku_b", "support_a", "support_b").agg(F.count(F.lit(1)).alias("orders"))
            .where(F.col("orders") >= min_orders)
            .select("sku_a", "sku_b", "orders", "support_a", "support_b"))
