"""Jobs over the shop database's change feed: orders, users, sales,
reports, and the dashboard reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import activity as act
from shoplens.operators import dashboard, feed_quality, orders as ops, sales as sale_ops, segments, sketches, users
from shoplens.plans.logs import log_collector
from shoplens.sources import app_logs, change_feed as feed
from shoplens.sources.tables import DB_CHANGES, PROVINCES, app_log_posts, read_table

DEFAULT_DAY = "2026-03-05"
DEFAULT_AS_OF = "2026-03-09"


def _changes(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, DB_CHANGES)


def change_router(spark: SparkSession, base: str) -> DataFrame:
    """Inserted orders, lines and users, one message per row image."""
    images = feed.row_images(_changes(spark, base),
                             [feed.ORDER_INFO, feed.ORDER_DETAIL, feed.USER_INFO], ["INSERT"])
    return feed_quality.route_changes(images)


def change_feed_audit(spark: SparkSession, base: str) -> DataFrame:
    """Entries, re-reads, row images and delay per table and operation."""
    return feed_quality.change_feed_audit(_changes(spark, base))


def order_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Inserted orders, decoded and masked, one row per order id."""
    return feed.orders(_changes(spark, base)).select(*feed.ORDER_COLUMNS)


def order_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Inserted order images that cannot be stored, with the reason."""
    return feed.order_rejects(_changes(spark, base))


def user_dimension(spark: SparkSession, base: str) -> DataFrame:
    """Latest inserted profile of every user."""
    return feed.users(_changes(spark, base))


ORDER_STATE_COLUMNS = ["order_status", "user_id", "total_amount", "create_time", "operate_time",
                       "tracking_no"]
USER_STATE_COLUMNS = ["login_name", "user_level", "birthday", "gender"]


def orders_current_state(spark: SparkSession, base: str) -> DataFrame:
    """Current state of every order after inserts, updates and deletes."""
    cols = ORDER_STATE_COLUMNS
    changes = feed.changes(_changes(spark, base), feed.ORDER_INFO, ["id", *cols], dedup=False)
    state = ops.current_state(changes, cols)
    return state.withColumn("total_amount", F.col("total_amount").try_cast(feed.MONEY)).select(
        "id", *cols, "last_change_id")


def users_current_state(spark: SparkSession, base: str) -> DataFrame:
    """Current profile of every user after inserts, updates and deletes."""
    cols = USER_STATE_COLUMNS
    changes = feed.changes(_changes(spark, base), feed.USER_INFO, ["id", *cols], dedup=False)
    return ops.current_state(changes, cols)


def order_lifecycle(spark: SparkSession, base: str) -> DataFrame:
    """When every order was created, paid, shipped, cancelled and deleted."""
    return ops.order_lifecycle(feed.changes(_changes(spark, base), feed.ORDER_INFO, ["id", "order_status"], dedup=False))


def user_history(spark: SparkSession, base: str) -> DataFrame:
    """Every version of each user's profile with its period of validity."""
    return users.user_history(feed.changes(_changes(spark, base), feed.USER_INFO, ["id", *users.PROFILE]))


def erase_deleted_users(spark: SparkSession, base: str) -> DataFrame:
    """Orders without the personal data of customers who have been deleted."""
    changes = feed.changes(_changes(spark, base), feed.USER_INFO, ["id"], dedup=False)
    return users.erase_buyers(order_ingest(spark, base), users.deleted_users(changes)).select(
        "id", "erased", *users.PERSONAL, "province_id", "total_amount", "create_date")


def topic_messages(spark: SparkSession, base: str) -> DataFrame:
    """Messages for the topics of app logs and of inserted orders, lines and users."""
    return feed_quality.topic_messages(log_collector(spark, base), change_router(spark, base))


def order_status_daily(spark: SparkSession, base: str) -> DataFrame:
    """Orders and amount per creation day and current status."""
    return ops.order_status_daily(orders_current_state(spark, base))


def payment_mix(spark: SparkSession, base: str) -> DataFrame:
    """Orders and amount per day and payment method."""
    return ops.payment_mix(order_ingest(spark, base))


def order_value_bands(spark: SparkSession, base: str) -> DataFrame:
    """Orders and amount per day and order value band."""
    return ops.order_value_bands(order_ingest(spark, base))


def province_sales(spark: SparkSession, base: str, date: str = DEFAULT_DAY) -> DataFrame:
    """Orders and amount per province on one day."""
    return ops.province_sales(order_ingest(spark, base), read_table(spark, base, PROVINCES), date)


def region_sales_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Order amount by region, province and day with subtotals."""
    return ops.region_sales_rollup(order_ingest(spark, base), read_table(spark, base, PROVINCES))


def order_line_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Orders and lines paired by order id, ignoring arrival times."""
    raw = _changes(spark, base)
    return ops.order_line_pairs(feed.orders(raw), feed.lines(raw))


def order_line_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Each order's stated total against the sum of its lines."""
    raw = _changes(spark, base)
    return ops.order_line_reconciliation(feed.orders(raw), feed.lines(raw))


def payment_latency(spark: SparkSession, base: str) -> DataFrame:
    """Seconds from order creation to payment, per day."""
    changes = feed.changes(_changes(spark, base), feed.ORDER_INFO, ["id", "order_status"])
    return ops.payment_latency(changes)


def repeat_buyers(spark: SparkSession, base: str) -> DataFrame:
    """Buyers with more than one order."""
    return ops.repeat_buyers(order_ingest(spark, base))


def buyer_rfm(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Recency, frequency and spend of every buyer with quintile scores."""
    return ops.buyer_rfm(order_ingest(spark, base), as_of)


def buyer_segments(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Buyers clustered by recency, frequency and spend."""
    return segments.buyer_segments(ops.rfm_values(order_ingest(spark, base), as_of))


def user_level_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Orders and amount per day and buyer membership level."""
    raw = _changes(spark, base)
    return ops.user_level_revenue(feed.orders(raw), feed.users(raw))


def streaming_hourly_order_amounts(spark: SparkSession, base: str) -> DataFrame:
    """Orders and amount per creation day and hour."""
    return ops.hourly_order_amounts(order_ingest(spark, base))


def hourly_order_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Next day's order amount per hour from the last week's hours."""
    return ops.hourly_forecast(ops.hourly_order_amounts(order_ingest(spark, base)))


def approx_order_amount_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile order amount per day."""
    return sketches.amount_quantiles(order_ingest(spark, base))


def _sales_with_arrival(spark: SparkSession, base: str) -> DataFrame:
    raw = _changes(spark, base)
    return sale_ops.sale_details(feed.lines(raw), feed.orders(raw), feed.user_images(raw))


def sale_details(spark: SparkSession, base: str) -> DataFrame:
    """One sale row per order line: line, order and buyer profile."""
    return _sales_with_arrival(spark, base).select(*sale_ops.SALE_COLUMNS)


def user_ages(spark: SparkSession, base: str, as_of: str = DEFAULT_DAY) -> DataFrame:
    """Every user's age in completed years."""
    return sale_ops.user_ages(feed.users(_changes(spark, base)), as_of)


def sales_by_age_gender(spark: SparkSession, base: str) -> DataFrame:
    """Sale lines and revenue per day, age band and gender."""
    return sale_ops.sales_by_age_gender(_sales_with_arrival(spark, base))


def sale_rows_daily(spark: SparkSession, base: str) -> DataFrame:
    """Health of the sale join per day."""
    return sale_ops.sale_rows_daily(_sales_with_arrival(spark, base))


def sku_revenue_ranking(spark: SparkSession, base: str) -> DataFrame:
    """The twenty products with the most line revenue per day."""
    return sale_ops.sku_revenue_ranking(_sales_with_arrival(spark, base))


def sku_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Products bought together in at least five orders."""
    return sale_ops.sku_pairs(feed.lines(_changes(spark, base)))


def orphan_lines(spark: SparkSession, base: str) -> DataFrame:
    """Lines whose order never arrived."""
    raw = _changes(spark, base)
    any_orders = feed.inserted(raw, feed.ORDER_INFO, ["id"])
    return sale_ops.orphan_lines(feed.lines(raw), any_orders)


def _dau(spark: SparkSession, base: str) -> DataFrame:
    posts = app_log_posts(spark, base)
    return act.first_startups(app_logs.startups(posts, dedup=False))


def realtime_totals(spark: SparkSession, base: str, date: str = DEFAULT_DAY) -> DataFrame:
    """Active devices, new devices and order amount of one day."""
    return dashboard.realtime_totals(_dau(spark, base), order_ingest(spark, base), date)


def hourly_comparison(spark: SparkSession, base: str, metric: str = "dau",
                      date: str = DEFAULT_DAY) -> DataFrame:
    """Hourly series of a metric for a day and the day before."""
    return dashboard.hourly_comparison(_dau(spark, base), order_ingest(spark, base), metric, date)


def hourly_comparison_orders(spark: SparkSession, base: str) -> DataFrame:
    """Hourly order amount for the default day and the day before."""
    return hourly_comparison(spark, base, "order_amount")
