"""Jobs over the app log feed: collector output, event reports, alerts,
rings, abuse scores, estimates and feed health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import abuse_model, alerts, engagement, feed_quality, recommendations, rings, sketches
from shoplens.sources import app_logs
from shoplens.sources.tables import DEVICE_REVIEWS, app_log_posts, read_table


def log_collector(spark: SparkSession, base: str) -> DataFrame:
    """Every post whose body is a JSON object, stamped with the collector's
    time and tagged with its topic (startup, event or none)."""
    classified = app_logs.classify_posts(app_log_posts(spark, base))
    return feed_quality.collect_logs(classified).dropDuplicates(["post_id"])


def hourly_event_counts(spark: SparkSession, base: str) -> DataFrame:
    """Events and distinct devices per day, hour and action."""
    return engagement.hourly_event_counts(app_logs.events(app_log_posts(spark, base)))


def page_transitions(spark: SparkSession, base: str) -> DataFrame:
    """How often users go from each page to each next page."""
    return engagement.page_transitions(app_logs.events(app_log_posts(spark, base)))


def item_funnel(spark: SparkSession, base: str) -> DataFrame:
    """Per item: devices that clicked, carted, favoured, took a coupon."""
    return engagement.item_funnel(app_logs.events(app_log_posts(spark, base), dedup=False))


def top_coupon_items(spark: SparkSession, base: str) -> DataFrame:
    """The ten items whose coupons most accounts took, per day."""
    return engagement.top_coupon_items(app_logs.events(app_log_posts(spark, base)))


def approx_top_items(spark: SparkSession, base: str) -> DataFrame:
    """The twenty items with most events per day."""
    return engagement.top_items(app_logs.events(app_log_posts(spark, base)))


def coupon_abuse_daily(spark: SparkSession, base: str) -> DataFrame:
    """Daily coupon profile of each device, flagged when many accounts take
    coupons without browsing."""
    return engagement.coupon_abuse_daily(app_logs.events(app_log_posts(spark, base)))


def device_window_activity(spark: SparkSession, base: str, length_s: int = 30,
                           slide_s: int = 5) -> DataFrame:
    """Per device and sliding window: coupon accounts and items, actions,
    and whether a product was viewed."""
    return alerts.device_window_activity(app_logs.events(app_log_posts(spark, base), dedup=False), length_s, slide_s)


def raw_coupon_alerts(spark: SparkSession, base: str, length_s: int = 30, slide_s: int = 5,
                      veto: str | None = alerts.VETO) -> DataFrame:
    """Every window meeting the coupon-abuse rule, before throttling."""
    return alerts.raw_coupon_alerts(app_logs.events(app_log_posts(spark, base), dedup=False), length_s, slide_s,
                                    veto=veto)


def raw_coupon_alerts_long(spark: SparkSession, base: str) -> DataFrame:
    """The same rule over 300 s windows sliding by 60 s."""
    return raw_coupon_alerts(spark, base, 300, 60)


def coupon_alerts_long(spark: SparkSession, base: str) -> DataFrame:
    """Throttled alerts under the five-minute rule: 300 s windows sliding
    by 60 s, at most one alert per device and minute."""
    return coupon_alerts(spark, base, 300, 60)


def coupon_alerts(spark: SparkSession, base: str, length_s: int = 30, slide_s: int = 5) -> DataFrame:
    """Coupon-abuse alerts, at most one per device and minute."""
    return alerts.coupon_alerts(app_logs.events(app_log_posts(spark, base), dedup=False), length_s, slide_s)


def alert_precision(spark: SparkSession, base: str) -> DataFrame:
    """Alerted devices per day, and how many the risk team confirmed."""
    return alerts.alert_precision(coupon_alerts(spark, base), read_table(spark, base, DEVICE_REVIEWS))


def account_device_rings(spark: SparkSession, base: str) -> DataFrame:
    """Accounts and devices grouped into rings linked by shared use."""
    return rings.account_device_rings(app_logs.activity(app_log_posts(spark, base), dedup=False))


def abuse_classifier(spark: SparkSession, base: str) -> DataFrame:
    """Abuse probability of every active device, learned from verdicts."""
    posts = app_log_posts(spark, base)
    return abuse_model.abuse_scores(app_logs.activity(posts), app_logs.events(posts),
                                    read_table(spark, base, DEVICE_REVIEWS))


def approx_dau(spark: SparkSession, base: str) -> DataFrame:
    """Estimated daily active devices."""
    return sketches.approx_dau(app_logs.startups(app_log_posts(spark, base), dedup=False))


def approx_accounts_per_device(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct accounts per device and day."""
    return sketches.approx_accounts_per_device(app_logs.activity(app_log_posts(spark, base), dedup=False))


def late_posts_report(spark: SparkSession, base: str) -> DataFrame:
    """How late posts reach the feed, per collector and day."""
    posts = app_log_posts(spark, base).select("post_id", "collector", "received_at").dropDuplicates(["post_id"])
    return feed_quality.late_posts_report(posts)


def duplicate_posts_report(spark: SparkSession, base: str) -> DataFrame:
    """Redelivered rows and re-posted bodies per day."""
    return feed_quality.duplicate_posts_report(app_log_posts(spark, base))


def streaming_alert_late_events(spark: SparkSession, base: str, delay_s: int = 60) -> DataFrame:
    """Events the streaming alert job drops as too late, per device and day.

    The stream reads posts in arrival (post_id) order; its watermark is the
    greatest event time seen so far less ``delay_s``. An event whose time is
    at or below the watermark of the posts before it is dropped. Counted
    exactly in batch with the running maximum of ``late_posts_report``."""
    events = app_logs.events(app_log_posts(spark, base)).select(
        "post_id", "mid", "log_date", F.timestamp_millis("ts").alias("received_at"))
    lag = feed_quality.post_lag(events)
    late = lag.where(F.col("lag") > delay_s)
    return (late.groupBy("mid", "log_date")
            .agg(F.count(F.lit(1)).alias("late_events"), F.max("lag").alias("max_lag_seconds")))


def item_recommendations(spark: SparkSession, base: str, until: str = "2026-03-08 00:00:00") -> DataFrame:
    """Ten items for every account that it has not used, learned from events before ``until`` (UTC)."""
    end = F.unix_millis(F.to_timestamp(F.lit(f"{until}+00:00")))
    events = app_logs.events(app_log_posts(spark, base), dedup=False)
    return recommendations.unused_items(events.where(F.col("ts") < end))
