"""Jobs over startups and events: active devices, retention, sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import activity as act
from shoplens.sources import app_logs
from shoplens.sources.tables import PROVINCES, app_log_posts, read_table


def decode_startups(spark: SparkSession, base: str) -> DataFrame:
    """Typed startup logs with date and hour, one row per post."""
    return app_logs.startups(app_log_posts(spark, base))


def decode_events(spark: SparkSession, base: str) -> DataFrame:
    """Typed event logs with page and item ids as text, one row per post."""
    return app_logs.events(app_log_posts(spark, base))


def startup_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Startup posts that cannot be decoded, with post_id and reason."""
    return app_logs.decode_rejects(app_log_posts(spark, base), app_logs.STARTUP)


def event_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Event posts that cannot be decoded, with post_id and reason."""
    return app_logs.decode_rejects(app_log_posts(spark, base), app_logs.EVENT)


def log_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Posts that are neither startups nor events, with the reason."""
    return app_logs.log_rejects(app_log_posts(spark, base))


def daily_active_devices(spark: SparkSession, base: str) -> DataFrame:
    """One row per device and day: the device's first startup that day."""
    return act.first_startups(app_logs.startups(app_log_posts(spark, base), dedup=False)).select(
        *act.DAU_COLUMNS)


def dau_by_day(spark: SparkSession, base: str) -> DataFrame:
    """Active devices, active accounts and startups per day."""
    return act.dau_by_day(app_logs.startups(app_log_posts(spark, base)))


def new_devices_by_day(spark: SparkSession, base: str) -> DataFrame:
    """Devices first seen on each day."""
    return act.new_devices_by_day(app_logs.startups(app_log_posts(spark, base), dedup=False))


def dau_by_segment(spark: SparkSession, base: str) -> DataFrame:
    """Active devices per day by os, version, channel and area."""
    return act.dau_by_segment(daily_active_devices(spark, base))


def province_dau(spark: SparkSession, base: str) -> DataFrame:
    """Active devices per day and province, from the first startup's area."""
    return act.province_dau(daily_active_devices(spark, base), read_table(spark, base, PROVINCES))


def version_adoption(spark: SparkSession, base: str) -> DataFrame:
    """Share of each day's active devices on each app version."""
    return act.version_adoption(daily_active_devices(spark, base))


def device_retention(spark: SparkSession, base: str) -> DataFrame:
    """Devices of each first-day cohort active again 0 to 6 days later."""
    return act.device_retention(app_logs.startups(app_log_posts(spark, base), dedup=False))


def accounts_per_device(spark: SparkSession, base: str) -> DataFrame:
    """Distinct accounts, posts, first and last activity of every device."""
    return act.accounts_per_device(app_logs.activity(app_log_posts(spark, base)))


def device_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Sessions of every device, split at 30 minutes of silence."""
    return act.device_sessions(app_logs.activity(app_log_posts(spark, base)))


def session_daily(spark: SparkSession, base: str) -> DataFrame:
    """Sessions, devices, median session length and mean posts per day."""
    return act.session_daily(device_sessions(spark, base))
