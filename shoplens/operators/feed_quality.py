"""The log collector's output and health reports on both feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.dates import utc_date
from shoplens.functions.json import stamp_ts

ROUTED = ("startup", "event")

def collect_logs(classified: DataFrame) -> DataFrame:
    """Stamp, archive and route: one row per post whose body is a JSON
    object, of any type.

    ``classified`` comes from ``app_logs.classify_posts``. ``value`` is the
    body with ``ts`` set to the collector's time in epoch ms; ``topic`` is
    ``startup`` or ``event`` when the body's type is exactly that, else
    NULL (archived but not routed)."""
    objects = classified.where(
        F.coalesce(~F.col("reason").isin("null_body", "not_json"), F.lit(True)))
    typ = F.col("rec.type")
    return objects.select(
        "post_id",
        F.when(typ.isin(*ROUTED), typ).alias("topic"),
        "log_date", "ts",
        stamp_ts(F.col("body"), F.col("ts")).alias("value"))


def post_lag(posts: DataFrame, block: int = 65_536) -> DataFrame:
    """Add ``lag`` (seconds) to posts with post_id and received_at: how far
    a post's received_at lies behind the greatest received_at of all posts
    with a smaller post_id, or 0.

    That running maximum is computed without a global sort in one task:
    posts are cut into post_id blocks; a window inside each block gives the
    maximum so far, and a window over one summary row per block gives the
    maximum of all earlier blocks."""
    rows = posts.select("*", F.unix_micros("received_at").alias("_us"),
                        F.floor(F.col("post_id") / block).alias("_block"))
    in_block = Window.partitionBy("_block").orderBy("post_id").rowsBetween(
        Window.unboundedPreceding, -1)
    rows = rows.withColumn("_prev_in_block", F.max("_us").over(in_block))
    blocks = rows.groupBy("_block").agg(F.max("_us").alias("_block_max"))
    before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    # One row per block of posts: this global window is small.
    blocks = blocks.select("_block", F.max("_block_max").over(before).alias("_prev_blocks"))
    prior = F.greatest(F.col("_prev_in_block"), F.col("_prev_blocks"))
    lag_s = F.greatest(F.coalesce((prior - F.col("_us")) / F.lit(1e6), F.lit(0.0)), F.lit(0.0))
    return (rows.join(blocks, "_block").withColumn("lag", lag_s)
            .drop("_us", "_block", "_prev_in_block", "_prev_blocks"))


def late_posts_report(posts: DataFrame) -> DataFrame:
    """Per (collector, UTC day): posts, posts more than 1 minute and 1 hour
    late (see :func:`post_lag`), and the greatest lateness in seconds.
    ``posts`` holds post_id, collector, received_at once per post_id."""
    lagged = post_lag(posts).select(
        "collector", utc_date(F.col("received_at")).alias("day"), "lag")
    return (lagged.groupBy("collector", "day")
            .agg(F.count(F.lit(1)).alias("posts"),
                 F.count(F.when(F.col("lag") > 60, 1)).alias("late_1m"),
                 F.count(F.when(F.col("lag") > 3600, 1)).alias("late_1h"),
                 F.max("lag").cast("double").alias("max_lag_seconds")))


def duplicate_posts_report(raw: DataFrame) -> DataFrame:
    """Per UTC day: all rows, redelivered copies, and re-posted bodies.

    A re-post is a distinct post whose body equals the body of an earlier
    post_id. Bodies are grouped by their SHA-256 and length, so the shuffle
    carries 40 bytes per post instead of bodies of several KB."""
    day = utc_date(F.col("received_at"))
    rows = raw.groupBy(day.alias("day")).agg(F.count(F.lit(1)).alias("rows"))
    posts = (raw.select("post_id", day.alias("day"),
                        F.when(F.col("body").isNotNull(),
                               F.struct(F.sha2("body", 256).alias("h"),
                                        F.length("body").alias("n"))).alias("key"))
             .dropDuplicates(["post_id"]))
    firsts = (posts.where(F.col("key").isNotNull()).groupBy("key")
              .agg(F.min("post_id").alias("first_post")))
    tagged = posts.join(firsts, "key", "left")
    per_day = tagged.groupBy("day").agg(
        F.count(F.lit(1)).alias("distinct_posts"),
        F.count(F.when(F.col("post_id") > F.col("first_post"), 1)).alias("reposted"))
    return (rows.join(per_day, "day", "left")
            .select("day", "rows",
                    (F.col("rows") - F.coalesce("distinct_posts", F.lit(0))).alias("redelivered"),
                    F.coalesce("reposted", F.lit(0)).cast("long").alias("reposted")))


def change_feed_audit(raw: DataFrame) -> DataFrame:
    """Per (database, table_name, entry_type, event_type): distinct entries,
    re-read copies, row images and the greatest arrival delay."""
    def images(col: str) -> F.Column:
        return F.when(F.col(col).isNotNull(), F.size(col)).otherwise(0)

    n_images = images("after_rows") + F.when(F.col("event_type") == "DELETE",
                                             images("before_rows")).otherwise(0)
    delay = (F.unix_micros("arrived_at") - F.unix_micros("executed_at")) / F.lit(1e6)
    keys = ["database", "table_name", "entry_type", "event_type"]
    per_entry = (raw.select("change_id", *keys, n_images.alias("images"), delay.alias("delay"))
                 .groupBy("change_id", *keys)
                 .agg(F.count(F.lit(1)).alias("copies"), F.max("images").alias("images"),
                      F.max("delay").alias("delay")))
    return per_entry.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("entries"),
        (F.sum("copies") - F.count(F.lit(1))).alias("reread"),
        F.sum("images").cast("long").alias("rows"),
        F.max("delay").cast("double").alias("max_delay_seconds"))


def route_changes(images: DataFrame) -> DataFrame:
    """Messages of the change router: change_id, row_no, topic (the table
    name), arrived_at, fields. ``images`` come from
    ``change_feed.row_images``."""
    return (images.select("change_id", "row_no", F.col("table_name").alias("topic"),
                          "arrived_at", "fields")
            .dropDuplicates(["change_id", "row_no"]))


def messages(routed: DataFrame) -> DataFrame:
    """Routed rows as (topic, value): each row a JSON object of strings."""
    return routed.select("topic", F.to_json("fields").alias("value"))


def topic_messages(collected: DataFrame, routed: DataFrame) -> DataFrame:
    """The messages of both feeds: topic, source_id (post_id or change_id), row_no
    (0 for posts) and value, a JSON object. ``collected`` comes from
    :func:`collect_logs`, ``routed`` from :func:`route_changes`."""
    logs = collected.where(F.col("topic").isNotNull()).select(
        "topic", F.col("post_id").alias("source_id"), F.lit(0).alias("row_no"), "value")
    return logs.unionByName(routed.select(
        "topic", F.col("change_id").alias("source_id"), "row_no", F.to_json("fields").alias("value")))
