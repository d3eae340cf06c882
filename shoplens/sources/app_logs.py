"""App log posts: classify, decode and quarantine.

A post counts once per ``post_id`` (a redelivered post is an identical row).
Its time ``ts`` is the collector's ``received_at`` in epoch milliseconds; a
``ts`` the client sent is ignored. A *startup* or *event* is a post whose body
is a JSON object with ``type`` exactly ``startup`` / ``event`` and a non-empty
``mid``. Every other post is a reject, with the first reason that applies:
``null_body``, ``not_json``, ``other_type``, ``no_mid``.

Duplicates are dropped after the rows are projected to the columns a job
needs, so the de-duplicating shuffle carries small rows, never whole bodies.
Few posts have copies, so rows are dealt out by ``post_id`` first and compared
there: looking for copies before the shuffle would sort every part of the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.dates import epoch_millis, utc_date_of_millis, utc_hour_of_millis
from shoplens.functions.json import parse_record
from shoplens.session import shuffle_parts

STARTUP = "startup"
EVENT = "event"

STARTUP_FIELDS = ["mid", "uid", "appid", "area", "os", "ch", "vs"]
EVENT_FIELDS = ["mid", "uid", "appid", "area", "os", "evid", "pgid", "npgid", "itemid"]

STARTUP_COLUMNS = ["post_id", *STARTUP_FIELDS, "ts", "log_date", "log_hour"]
EVENT_COLUMNS = ["post_id", *EVENT_FIELDS, "ts", "log_date", "log_hour"]


# Every body field a job reads, extracted as text in one pass over the
# body: strings as they are, numbers as their JSON text, JSON null or absent
# as NULL. ``_corrupt`` receives the text of a body that is not a JSON object.
RECORD = ("type string, mid string, uid string, appid string, area string, os string, "
          "ch string, vs string, evid string, pgid string, npgid string, itemid string, "
          "_corrupt string")


def classify_posts(raw: DataFrame) -> DataFrame:
    """Add ``rec`` (the body's fields; see ``parse_record``), ``ts``, ``log_date``, ``log_hour``, ``kind`` (``startup``,
    ``event`` or NULL) and ``reason`` (NULL for startups and events) to raw
    posts. Rows are not de-duplicated.

    The body is parsed once per row. The record comes out of a generator,
    so filters on its fields stay above it instead of being pushed down
    into the scan, where they would parse the body again for every field
    they read."""
    body = F.col("body")
    record = parse_record(body, RECORD)
    posts = raw.select("post_id", "collector", "received_at", "body",
                                          F.explode(F.array(record)).alias("rec"),
                                          epoch_millis(F.col("received_at")).alias("ts"))
    typ = F.col("rec.type")
    mid = F.col("rec.mid")
    reason = (F.when(body.isNull() | (body == ""), F.lit("null_body"))
              .when(F.col("rec").isNull() | F.col("rec._corrupt").isNotNull()
                    | ~F.rtrim(body, F.lit(" \t\r\n")).endswith("}"), F.lit("not_json"))
              .when(typ.isNull() | ~typ.isin(STARTUP, EVENT), F.lit("other_type"))
              .when(mid.isNull() | (F.length(mid) == 0), F.lit("no_mid")))
    return posts.select(
        "*",
        F.when(reason.isNull(), typ).alias("kind"),
        reason.alias("reason"),
        utc_date_of_millis(F.col("ts")).alias("log_date"),
        utc_hour_of_millis(F.col("ts")).alias("log_hour"),
    )


def _once(rows: DataFrame) -> DataFrame:
    """One row per ``post_id``."""
    return rows.repartition(shuffle_parts(rows.sparkSession), "post_id").dropDuplicates(["post_id"])


def _typed(raw: DataFrame, kind: str, fields: list[str], columns: list[str],
           dedup: bool) -> DataFrame:
    posts = classify_posts(raw).where(F.col("kind") == kind)
    typed = posts.select(
        "post_id", *[F.col(f"rec.{name}").alias(name) for name in fields],
        "ts", "log_date", "log_hour",
    ).select(*columns)
    return _once(typed) if dedup else typed


def startups(raw: DataFrame, dedup: bool = True) -> DataFrame:
    """Typed startups: post_id, mid, uid, appid, area, os, ch, vs, ts,
    log_date, log_hour. Fields are as sent; a number becomes its JSON text.

    ``dedup=False`` keeps redelivered copies, for callers that only take
    distinct values or extremes, where copies cannot change the answer."""
    return _typed(raw, STARTUP, STARTUP_FIELDS, STARTUP_COLUMNS, dedup)


def events(raw: DataFrame, dedup: bool = True) -> DataFrame:
    """Typed events: post_id, mid, uid, appid, area, os, evid, pgid, npgid,
    itemid, ts, log_date, log_hour. Page and item ids are text whether they
    were sent as numbers or strings."""
    return _typed(raw, EVENT, EVENT_FIELDS, EVENT_COLUMNS, dedup)


def activity(raw: DataFrame, dedup: bool = True) -> DataFrame:
    """Startups and events together: post_id, kind, mid, uid, evid, ts,
    log_date (``evid`` is NULL for startups)."""
    posts = classify_posts(raw).where(F.col("kind").isNotNull())
    rows = posts.select(
        "post_id", "kind", F.col("rec.mid").alias("mid"), F.col("rec.uid").alias("uid"),
        F.when(F.col("kind") == EVENT, F.col("rec.evid")).alias("evid"),
        "ts", "log_date",
    )
    return _once(rows) if dedup else rows


def log_rejects(raw: DataFrame) -> DataFrame:
    """Posts no job can use: post_id, received_at, collector, reason."""
    rejects = (classify_posts(raw).where(F.col("reason").isNotNull())
               .select("post_id", "received_at", "collector", "reason"))
    return rejects.dropDuplicates(["post_id"])


def decode_rejects(raw: DataFrame, kind: str) -> DataFrame:
    """Posts meant as ``kind`` that cannot be decoded: the body names the
    type but is cut off or not an object, or it lacks a usable ``mid``.
    Columns: post_id, received_at, reason."""
    posts = classify_posts(raw)
    cut_off = (F.col("reason") == "not_json") & F.col("body").contains(f'"{kind}"')
    no_mid = (F.col("reason") == "no_mid") & (F.col("rec.type") == kind)
    bad = cut_off | no_mid
    return (posts.where(bad).select("post_id", "received_at", "reason")
            .dropDuplicates(["post_id"]))
