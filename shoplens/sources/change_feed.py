"""The shop database's change feed: entries, row images, typed rows.

An entry counts once per ``change_id`` (a re-read entry is an identical
row). Each entry holds one or more row images, each a list of
``(name, value)`` pairs with every value a string. Jobs read rows by column
name, so a missing column is NULL rather than an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.dates import DATETIME_PATTERN
from shoplens.functions.text import mask_phone

SHOP = "shop"
ORDER_INFO = "order_info"
ORDER_DETAIL = "order_detail"
USER_INFO = "user_info"

ORDER_FIELDS = ["id", "province_id", "consignee", "order_comment", "consignee_tel",
                "order_status", "payment_way", "user_id", "img_url", "total_amount",
                "expire_time", "delivery_address", "create_time", "operate_time",
                "tracking_no", "parent_order_id", "out_trade_no", "trade_body"]
LINE_FIELDS = ["id", "order_id", "sku_id", "sku_name", "img_url", "order_price", "sku_num"]
USER_FIELDS = ["id", "login_name", "user_level", "birthday", "gender"]

MONEY = "decimal(18,2)"


def row_images(raw: DataFrame, tables: list[str], event_types: list[str],
               image: str = "after", database: str = SHOP) -> DataFrame:
    """One row per row image of ROWDATA entries of ``database`` and
    ``tables`` with an event type in ``event_types``.

    ``image`` picks ``after_rows`` or ``before_rows``. Columns: change_id,
    row_no (0-based position in the entry), table_name, event_type,
    executed_at, arrived_at, fields (column name to value). Copies of a
    re-read entry give identical rows; callers drop them by
    (change_id, row_no) once they have projected what they need.
    """
    rows_col = f"{image}_rows"
    entries = raw.where(
        (F.col("entry_type") == "ROWDATA") & (F.col("database") == database)
        & F.col("table_name").isin(*tables) & F.col("event_type").isin(*event_types))
    exploded = entries.select(
        "change_id", "table_name", "event_type", "executed_at", "arrived_at",
        F.posexplode(rows_col).alias("row_no", "pairs"))
    return exploded.select(
        "change_id", F.col("row_no").cast("int").alias("row_no"), "table_name", "event_type",
        "executed_at", "arrived_at",
        F.map_from_entries(F.transform("pairs", lambda p: F.struct(p["name"], p["value"])))
        .alias("fields"))


def _fields(images: DataFrame, names: list[str]) -> list:
    return [F.col("fields")[name].alias(name) for name in names]


def create_date(create_time: F.Column) -> F.Column:
    """Day of a ``yyyy-MM-dd HH:mm:ss`` time text, NULL for any other form."""
    return F.when(create_time.rlike(DATETIME_PATTERN), F.substr(create_time, F.lit(1), F.lit(10)))


def create_hour(create_time: F.Column) -> F.Column:
    return F.when(create_time.rlike(DATETIME_PATTERN), F.substr(create_time, F.lit(12), F.lit(2)))


def inserted(raw: DataFrame, table: str, names: list[str], dedup: bool = True) -> DataFrame:
    """Inserted rows of one shop table with their arrival, once per image:
    change_id, row_no, arrived_at, executed_at and ``names``.

    ``dedup=False`` keeps copies of re-read entries, for callers that pick
    one version per key anyway (copies are identical)."""
    images = row_images(raw, [table], ["INSERT"])
    rows = images.select("change_id", "row_no", "arrived_at", "executed_at", *_fields(images, names))
    return rows.dropDuplicates(["change_id", "row_no"]) if dedup else rows


def order_images(raw: DataFrame, dedup: bool = True) -> DataFrame:
    """Every inserted order image, typed and masked, with ``reject`` naming
    why an image cannot be stored (NULL when it can)."""
    rows = inserted(raw, ORDER_INFO, ORDER_FIELDS, dedup)
    ct = F.col("create_time")
    reject = (F.when(F.col("id").isNull(), F.lit("null_id"))
              .when(ct.isNull() | ~ct.rlike(DATETIME_PATTERN), F.lit("bad_create_time")))
    return rows.select(
        "change_id", "row_no", "arrived_at",
        *[F.col(n).try_cast(MONEY).alias(n) if n == "total_amount"
          else mask_phone(F.col(n)).alias(n) if n == "consignee_tel"
          else F.col(n) for n in ORDER_FIELDS],
        create_date(ct).alias("create_date"), create_hour(ct).alias("create_hour"),
        reject.alias("reject"))


ORDER_COLUMNS = [*ORDER_FIELDS, "create_date", "create_hour"]


def latest_by_key(rows: DataFrame, key: str, columns: list[str],
                  order: list[str] = ("arrived_at", "change_id", "row_no")) -> DataFrame:
    """Keep, per ``key``, the row with the greatest ``order`` tuple.

    A grouped ``max_by`` aggregates partially on the map side, so a key
    with a third of all rows still shuffles one row per task."""
    version = F.struct(*[F.col(c) for c in order])
    payload = F.struct(*[F.col(c) for c in columns])
    return (rows.groupBy(key).agg(F.max_by(payload, version).alias("_latest"))
            .select(key, *[F.col("_latest")[c].alias(c) for c in columns if c != key]))


def orders(raw: DataFrame) -> DataFrame:
    """Orders as stored: the latest good inserted image per id, by
    (arrived_at, change_id). Columns of the order record plus
    create_date, create_hour and arrived_at."""
    good = order_images(raw, dedup=False).where(F.col("reject").isNull())
    cols = [*ORDER_COLUMNS, "arrived_at", "change_id"]
    return latest_by_key(good, "id", cols).select("id", *[c for c in cols if c != "id"])


def order_rejects(raw: DataFrame) -> DataFrame:
    """Inserted order images that are not stored: change_id, row_no, id, reason."""
    return (order_images(raw).where(F.col("reject").isNotNull())
            .select("change_id", "row_no", "id", F.col("reject").alias("reason")))


def lines(raw: DataFrame) -> DataFrame:
    """Order lines: the latest inserted image per line id by
    (arrived_at, change_id). Columns: id, order_id, sku_id, sku_name,
    img_url, order_price, sku_num, arrived_at, change_id."""
    rows = inserted(raw, ORDER_DETAIL, LINE_FIELDS, dedup=False).where(F.col("id").isNotNull())
    cols = [*LINE_FIELDS, "arrived_at", "change_id"]
    return latest_by_key(rows, "id", cols).select("id", *[c for c in cols if c != "id"])


def user_images(raw: DataFrame, dedup: bool = True) -> DataFrame:
    """Every inserted user image with a non-null id: change_id, row_no,
    arrived_at and the user fields."""
    return inserted(raw, USER_INFO, USER_FIELDS, dedup).where(F.col("id").isNotNull())


def users(raw: DataFrame) -> DataFrame:
    """User dimension: the latest inserted image per id by
    (arrived_at, change_id); updates and deletes are ignored."""
    cols = [*USER_FIELDS]
    return latest_by_key(user_images(raw, dedup=False), "id", cols).select(*USER_FIELDS)


def changes(raw: DataFrame, table: str, names: list[str], dedup: bool = True) -> DataFrame:
    """Every change to rows of one shop table, once per image: INSERT and
    UPDATE after-images and DELETE before-images, with change_id, row_no,
    event_type, executed_at, arrived_at and ``names``."""
    after = row_images(raw, [table], ["INSERT", "UPDATE"], image="after")
    before = row_images(raw, [table], ["DELETE"], image="before")
    both = after.unionByName(before)
    rows = both.select("change_id", "row_no", "event_type", "executed_at", "arrived_at",
                       *_fields(both, names))
    return rows.dropDuplicates(["change_id", "row_no"]) if dedup else rows
