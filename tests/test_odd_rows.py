"""Odd rows must not hide or stop anything: made-up events, orders and posts."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from shoplens.operators import  components, orders, ranking, sales, search, users


def test_impossible_order_dates_keep_their_rows(spark):
    rows = [("1", "a", d, "10", 5.0) for d in ("0000-00-00", "2024-02-30", "2024-03-01")]
    buyers = spark.createDataFrame(rows, "id string, user_id string, create_date string, create_hour string, total_amount double")
    assert orders.rfm_values(buyers, "2024-03-02").collect()[0]["recency_days"] == 1
    forecast = orders.hourly_forecast(buyers.withColumn("amount", F.col("total_amount")))
    assert forecast.count() == 24 and forecast.first()["forecast_date"] == "2024-03-02"


def test_a_huge_page_number_has_no_rows(spark):
    row = spark.createDataFrame([(7, 2_147_483_647, 10)], "total long, page int, size int")
    assert row.select(search.page_rows(F.col("total"), F.col("page"), F.col("size"))).first()[0] == 0


def test_a_long_chain_is_one_component(spark):
    edges = spark.range(500).select("id", (F.col("id") + 1).alias("next"))
    found = components.components(edges.union(spark.createDataFrame([(900, 901), (950, 950)], edges.schema)))
    groups = {r["component"]: r["count"] for r in found.groupBy("component").count().collect()}
    assert groups == {0: 501, 900: 2, 950: 1}


def test_large_orders_give_only_their_pairs(spark):
    lines = spark.range(5).crossJoin(spark.range(30).toDF("sku")).select(
        F.col("id").cast("string").alias("order_id"), F.format_string("s%02d", "sku").alias("sku_id"))
    pairs = sales.sku_pairs(lines)
    assert pairs.count() == 30 * 29 // 2
    assert pairs.where("orders = 5 and support_a = 5 and support_b = 5 and sku_a < sku_b").count() == 435


def test_lines_without_an_order_id_are_kept(spark):
    found = orders.order_line_pairs(spark.createDataFrame([("1",), ("2",)], "id string"), spark.createDataFrame(
        [("a", "1"), ("b", None), ("c", None), ("d", "9")], "id string, order_id string"))
    assert sorted((r["kind"], r["order_detail_id"] or "") for r in found.collect()) == [
        ("line_only", "b"), ("line_only", "c"), ("line_only", "d"), ("matched", "a"), ("order_only", "")]


def test_orders_and_users_through_their_changes(spark):
    t = [dt.datetime(2026, 3, 1, h) for h in range(6)]
    rows = [(1, 0, "INSERT", t[0], "o", "1001"), (2, 0, "UPDATE", t[2], "o", "1002"), (3, 0, "UPDATE", t[1], "o", "1002"),
            (4, 0, "DELETE", t[4], "o", "1002"), (5, 0, "UPDATE", t[3], "p", None), (6, 0, "INSERT", t[3], None, "1001")]
    changes = spark.createDataFrame(rows, "change_id long, row_no int, event_type string, executed_at timestamp, id string, "
                                          "order_status string")
    got = sorted(tuple(r) for r in orders.order_lifecycle(changes).collect())
    assert got == [("o", "1002", t[0], t[1], None, None, t[4]), ("p", None, None, None, None, None, None)]

    profiles = changes.select("*", *[F.lit("x").alias(c) for c in users.PROFILE])
    got = sorted(tuple(r)[:4] for r in users.user_history(profiles).collect())
    assert got == [("o", 1, t[0], t[1]), ("o", 2, t[1], t[2]), ("o", 3, t[2], t[4]), ("p", 1, t[3], None)]

    placed = spark.createDataFrame([(1, "o", "A", "1", "x"), (2, "p", "B", "2", "y"), (3, None, "C", "3", "z")],
                                   "id long, user_id string, consignee string, consignee_tel string, delivery_address string")
    erased = users.erase_buyers(placed, users.deleted_users(changes))
    got = sorted((r["id"], r["erased"], r["consignee"], r["user_id"]) for r in erased.collect())
    assert got == [(1, True, None, None), (2, False, "B", "p"), (3, False, "C", None)]


@pytest.fixture()
def many_ranges(spark):
    """Small tables stay in several partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_ranks_and_percentiles_with_one_huge_value(spark, many_ranges):
    values = [None, *[i // 3 for i in range(3000)], 10**15]
    rows = spark.createDataFrame([("a", v) for v in values], "day string, v long")
    ranked = ranking.global_rank(rows, "v", "r").select("v", "r").distinct().collect()
    assert {r["v"]: r["r"] for r in ranked} == {None: 1, **{i: 2 + 3 * i for i in range(1000)}, 10**15: 3002}
    assert ranking.value_ranks(rows, "v").count() == 1001
    ranges = ranking._in_ranges(rows.groupBy("v").count(), "v").groupBy("_b").count().collect()
    assert max(r["count"] for r in ranges) < 600
    middle = ranking.group_quantiles(rows, "day", "v", {"half": 0.5, "all": 1.0}).first()
    assert tuple(middle) == ("a", 3001, 500, 10**15)


def test_bulk_search_counts_every_row_of_a_product_name(spark):
    sold = [(i, "d", "Red Phone Case" if i % 2 else "red phone", 20 + i, "F") for i in range(10)] + [(99, "d", None, 1, "M")]
    sales_rows = spark.createDataFrame(sold, "order_detail_id int, dt string, sku_name string, user_age int, user_gender string")
    asked = spark.createDataFrame([("d", ["phone", "red"]), ("d", ["case", "red"]), ("d", ["blue", "red"]), ("e", ["red"])],
                                  "dt string, qkey array<string>")
    found = {tuple(r["qkey"]): (r["total"], r["age_20_29"], r["female"]) for r in search.batch_hits(asked, sales_rows).collect()}
    assert found == {("phone", "red"): (10, 10, 10), ("case", "red"): (5, 5, 5)}
