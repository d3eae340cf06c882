"""Parquet tables of the shop: one folder holds one ``<name>.parquet`` each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

APP_LOG_POSTS = "app_log_posts"
DB_CHANGES = "db_changes"
PROVINCES = "provinces"
SEARCH_REQUESTS = "search_requests"
DEVICE_REVIEWS = "device_reviews"


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(base, name))


def app_log_posts(spark: SparkSession, base: str) -> DataFrame:
    """The log posts, ready to be parsed on all cores.

    Input that comes in fewer partitions than there are cores (one small file) is
    dealt out by post_id first; larger input keeps its file splits and isn't shuffled."""
    posts = read_table(spark, base, APP_LOG_POSTS)
    cores = spark.sparkContext.defaultParallelism
    return posts.repartition(cores, "post_id") if posts.rdd.getNumPartitions() < cores else posts
