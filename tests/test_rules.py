"""Hand-built cases for the rules the jobs apply. All rows here are made
up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from shoplens.functions.text import mask_phone, tokens
from shoplens.operators import  sales, search
from shoplens.sources import app_logs

T0 = 1_704_067_200_000  # 2024-01-01 00:00:00 UTC in epoch ms


def _posts(spark, rows):
    return spark.createDataFrame(
        [Row(post_id=i, collector="c1", received_at=dt.datetime.fromtimestamp(ms / 1000, dt.timezone.utc),
             body=body) for i, ms, body in rows],
        "post_id long, collector string, received_at timestamp, body string")


def test_mask_phone(spark):
    df = spark.createDataFrame([("13800001234",), ("1234567",), ("12345",), (None,)], "t string")
    assert [r[0] for r in df.select(mask_phone(F.col("t"))).collect()] == [
        "138****1234", "123****", "****", None]


def test_ages(spark):
    df = spark.createDataFrame([("2000-06-15",), ("2000-06-16",), ("2000-12-01",), ("2030-01-01",),
                                ("n/a",), ("2000/06/15",), ("0000-00-00",), ("2000-02-29",)], "b string")
    got = [r[0] for r in df.select(sales.user_age(F.col("b"), F.to_date(F.lit("2024-06-15")))).collect()]
    assert got == [24, 23, 23, None, None, None, None, 24]
    feb = spark.createDataFrame([("2000-02-29",)], "b string")
    on_28 = feb.select(sales.user_age(F.col("b"), F.to_date(F.lit("2023-02-28")))).first()[0]
    on_1 = feb.select(sales.user_age(F.col("b"), F.to_date(F.lit("2023-03-01")))).first()[0]
    assert (on_28, on_1) == (22, 23)


def test_tokens(spark):
    df = spark.createDataFrame([("小米Play 手机",), ("  PLAY-pla ",), (None,), ("Ａｂ（x）",)], "s string")
    got = [list(r[0]) for r in df.select(tokens(F.col("s"))).collect()]
    assert got == [["小", "米", "play", "手", "机"], ["play", "pla"], [], ["ａｂ", "x"]]


def test_search_matching(spark):
    rows = spark.createDataFrame([("1", "小米Play 手机", "2024-01-02")], "order_detail_id string, sku_name string, dt string")
    hits = lambda kw: search.search_hits(rows, "2024-01-02", kw).count()
    assert [hits(k) for k in ["手机小米", "PLAY", "pla", "", "  ", None, "，"]] == [1, 1, 0, 0, 0, 0, 0]


def test_percent_rounding(spark):
    df = spark.createDataFrame([(23, 80), (57, 80), (0, 0), (1, 3)], "n long, t long")
    got = [r[0] for r in df.select(search.percent(F.col("n"), F.col("t"))).collect()]
    assert got == [28.8, 71.3, 0.0, 33.3]


def _hits(spark, ages_genders):
    return spark.createDataFrame([(a, g) for a, g in ages_genders], "user_age int, user_gender string")


def test_age_and_gender_shares(spark):
    age = {r.name: r.value for r in search.age_shares(_hits(spark, [(19, "F"), (20, "M"), (29, None), (30, "M")])).collect()}
    assert list(age.values()) == [25.0, 50.0, 25.0]
    unknown = {r.name: r.value for r in search.age_shares(_hits(spark, [(None, "F"), (25, "F")])).collect()}
    assert list(unknown.values()) == [0.0, 50.0, 0.0]
    g = {r.name: r.value for r in search.gender_shares(_hits(spark, [(1, "F")] * 23 + [(1, "M")] * 57)).collect()}
    assert g == {"female": 28.8, "male": 71.3}
    only_m = {r.name: r.value for r in search.gender_shares(_hits(spark, [(1, "M")])).collect()}
    assert only_m == {"female": 0.0, "male": 100.0}
    empty = {r.name: r.value for r in search.gender_shares(_hits(spark, [])).collect()}
    assert empty == {"female": 0.0, "male": 0.0}


def test_paging(spark):
    rows = spark.createDataFrame([(f"{i:02d}", "手机", "2024-01-02") for i in range(12)],
                                 "order_detail_id string, sku_name string, dt string")
    rows = rows.withColumn("user_age", F.lit(None).cast("int")).withColumn("user_gender", F.lit(None).cast("string"))
    sizes = [search.search_page(rows, "2024-01-02", "手机", p, 5).count() for p in range(1, 5)]
    assert sizes == [5, 5, 2, 0]
    seen = [r.order_detail_id for p in range(1, 4) for r in search.search_page(rows, "2024-01-02", "手机", p, 5).collect()]
    assert sorted(seen) == sorted(set(seen)) and len(seen) == 12
    with pytest.raises(ValueError):
        search.search_page(rows, "2024-01-02", "手机", 0, 5)


def _event(mid, uid, evid, s, item=1):
    return f'{{"type":"event","mid":"{mid}","uid":"{uid}","evid":"{evid}","itemid":{item},"ts":1}}'


def test_decode_keeps_text_and_rejects_bad_posts(spark):
    rows = [(1, T0, '{"type":"event","mid":"m","pgid":41,"npgid":"7","itemid":null}'),
            (2, T0, '{"type":"event","mid":"m","evid":"cou'), (3, T0, None), (4, T0, "ping"),
            (5, T0, '{"type":"EVENT","mid":"m"}'), (6, T0, '{"type":"event","mid":""}'), (7, T0, "[1]"),
            (1, T0, '{"type":"event","mid":"m","pgid":41,"npgid":"7","itemid":null}')]
    posts = _posts(spark, rows)
    ev = app_logs.events(posts).collect()
    assert [(r.post_id, r.pgid, r.npgid, r.itemid) for r in ev] == [(1, "41", "7", None)]
    reasons = {r.post_id: r.reason for r in app_logs.log_rejects(posts).collect()}
    assert reasons == {2: "not_json", 3: "null_body", 4: "not_json", 5: "other_type", 6: "no_mid", 7: "not_json"}
    assert {r.post_id for r in app_logs.decode_rejects(posts, "event").collect()} == {2, 6}


def test_line_order_window(spark):
    base = dt.datetime(2024, 1, 2, 10, 0, 0, tzinfo=dt.timezone.utc)
    at = lambda s: base + dt.timedelta(seconds=s)
    orders = spark.createDataFrame(
        [("o1", "1001", "2024-01-02 10:00:00", "u1", "2024-01-02", at(0))],
        "id string, order_status string, create_time string, user_id string, create_date string, arrived_at timestamp")
    lines = spark.createDataFrame(
        [(f"l{i}", "o1", "s", "phone", "10.00", "1", at(s)) for i, s in enumerate([-190, 0, 300, 301])],
        "id string, order_id string, sku_id string, sku_name string, order_price string, sku_num string, arrived_at timestamp")
    users = spark.createDataFrame([("u1", at(-5), 1, 0, "F", "1", "2000-01-01")],
                                  "id string, arrived_at timestamp, change_id long, row_no int, gender string, user_level string, birthday string")
    got = {r.order_detail_id: r for r in sales.sale_details(lines, orders, users).collect()}
    assert [got[f"l{i}"].dt for i in range(4)] == ["2024-01-02"] * 3 + [None]
    assert got["l1"].user_age == 24 and got["l1"].user_gender == "F"
    assert got["l3"].user_id is None and got["l3"].user_gender is None


def test_stamping_keeps_everything_but_ts(spark):
    from shoplens.operators import feed_quality
    ms = T0 + 123
    bodies = {
        1: '{"type":"event","ts":1,"mid":"m"}',
        2: '{"type":"startup","mid":"m"}',
        3: '{"ts":"abc","type":"x"}',
        4: '{"ts":null}',
        5: '{}',
        6: '{"type":"event","mid":"m","note":"say \\"ts\\": 5"}  ',
        7: '{"type":"EVENT","ts" : 17.5e2,"mid":"m"}',
    }
    posts = _posts(spark, [(i, ms, b) for i, b in bodies.items()])
    got = {r.post_id: (r.topic, r.value) for r in
           feed_quality.collect_logs(app_logs.classify_posts(posts)).collect()}
    stamp = str(ms)
    assert got == {
        1: ("event", '{"type":"event","ts":' + stamp + ',"mid":"m"}'),
        2: ("startup", '{"type":"startup","mid":"m","ts":' + stamp + '}'),
        3: (None, '{"ts":' + stamp + ',"type":"x"}'),
        4: (None, '{"ts":' + stamp + '}'),
        5: (None, '{"ts":' + stamp + '}'),
        6: ("event", '{"type":"event","mid":"m","note":"say \\"ts\\": 5","ts":' + stamp + '}'),
        7: (None, '{"type":"EVENT","ts" : ' + stamp + ',"mid":"m"}'),
    }


def _changes(spark, entries):
    schema = ("change_id long, database string, table_name string, entry_type string, event_type string, "
              "executed_at timestamp, before_rows array<array<struct<name:string,value:string>>>, "
              "after_rows array<array<struct<name:string,value:string>>>, arrived_at timestamp")
    at = dt.datetime(2024, 1, 2, 10, 0, tzinfo=dt.timezone.utc)
    rows = [(cid, db, table, "ROWDATA", op, at, None, [[{"name": k, "value": v} for k, v in img.items()] for img in imgs], at)
            for cid, db, table, op, imgs in entries]
    return spark.createDataFrame(rows, schema)


def test_change_routing_and_order_decoding(spark):
    from shoplens.operators import feed_quality
    from shoplens.sources import change_feed as feed
    good = {"id": "1", "total_amount": "12.50", "consignee_tel": "13800001234", "create_time": "2024-01-02 10:00:00.0"}
    other = {"id": "2", "total_amount": "", "consignee_tel": "12345", "create_time": "2024-01-02T10:00:00"}
    raw = _changes(spark, [
        (1, "shop", "order_info", "INSERT", [good, other]),
        (2, "shop", "order_info", "UPDATE", [dict(good, order_status="1002")]),
        (3, "shop", "payment_info", "INSERT", [{"id": "9"}]),
        (4, "shop_archive", "order_info", "INSERT", [good]),
        (1, "shop", "order_info", "INSERT", [good, other]),  # a re-read copy
    ])
    routed = feed_quality.route_changes(feed.row_images(raw, ["order_info", "order_detail", "user_info"], ["INSERT"]))
    assert sorted((r.change_id, r.row_no, r.topic) for r in routed.collect()) == [(1, 0, "order_info"), (1, 1, "order_info")]
    orders = {r.id: r for r in feed.orders(raw).collect()}
    assert list(orders) == ["1"]
    assert str(orders["1"].total_amount) == "12.50" and orders["1"].consignee_tel == "138****1234"
    assert (orders["1"].create_date, orders["1"].create_hour) == ("2024-01-02", "10")
    assert {(r.id, r.reason) for r in feed.order_rejects(raw).collect()} == {("2", "bad_create_time")}
