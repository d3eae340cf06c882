"""Queries without SQL: estimates within their error bounds, rings against
a brute-force union-find, the abuse score against held-out verdicts, and
forecasts and late counts against plain pandas."""

from __future__ import annotations

import datetime as dt
import math
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from shoplens.operators import abuse_model
from shoplens.plans import commerce, device_activity, logs, search
from shoplens.sources import app_logs
from shoplens.sources.tables import DEVICE_REVIEWS, read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_approx_dau_within_two_percent(spark, base):
    est = {r.log_date: r.devices_estimate for r in logs.approx_dau(spark, base).collect()}
    exact = {r.log_date: r.active_devices for r in device_activity.dau_by_day(spark, base).collect()}
    assert est.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(est[day] - n) <= 0.02 * n, (day, est[day], n)


def test_approx_accounts_per_device_error_bound(spark, base):
    est = logs.approx_accounts_per_device(spark, base).toPandas()
    act = app_logs.activity(read_table(spark, base, "app_log_posts"))
    exact = (act.groupBy("mid", "log_date").agg(F.countDistinct("uid").alias("n")).toPandas())
    both = est.merge(exact, on=["mid", "log_date"], how="outer")
    assert both["n"].notna().all() and both["accounts_estimate"].notna().all()
    err = (both["accounts_estimate"] - both["n"]).abs()
    ok = err <= both["n"].apply(lambda n: max(0.05 * n, 1))
    assert ok.mean() >= 0.95
    assert (err <= both["n"].apply(lambda n: max(0.2 * n, 2))).all()


def test_amount_quantiles_rank_error(spark, base):
    est = commerce.approx_order_amount_quantiles(spark, base).toPandas()
    orders = commerce.order_ingest(spark, base).where(F.col("total_amount").isNotNull()).toPandas()
    orders["a"] = orders["total_amount"].astype(float)
    for _, row in est.iterrows():
        day = orders[orders.create_date == row.create_date]["a"]
        assert row.orders == len(day)
        for col, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert row[col] in set(day)
            assert abs((day <= row[col]).mean() - p) <= 0.01 + 1 / len(day), (row.create_date, col)


def test_top_items_bound(spark, base):
    got = logs.approx_top_items(spark, base).toPandas()
    ev = device_activity.decode_events(spark, base).where(F.col("itemid").isNotNull()).toPandas()
    counts = ev.groupby(["log_date", "itemid"]).size().rename("n").reset_index()
    for day, grp in counts.groupby("log_date"):
        mine = got[got.log_date == day].merge(grp, on=["log_date", "itemid"])
        assert len(got[got.log_date == day]) <= 20
        bound = 0.001 * len(ev[ev.log_date == day])
        assert ((mine.events_estimate >= mine.n) & (mine.events_estimate - mine.n <= bound)).all()
        twentieth = grp.n.sort_values(ascending=False).iloc[min(19, len(grp) - 1)]
        must = set(grp[grp.n > twentieth + bound].itemid)
        assert must <= set(mine.itemid)


def _union_find(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[ra] = rb
    return find


def test_rings_match_union_find(spark, base):
    got = logs.account_device_rings(spark, base).toPandas()
    act = app_logs.activity(read_table(spark, base, "app_log_posts")).where(F.col("uid").isNotNull())
    edges = [(("device", r.mid), ("account", r.uid)) for r in act.select("mid", "uid").distinct().collect()]
    find = _union_find(edges)
    nodes = {n for e in edges for n in e}
    members = {}
    for n in nodes:
        members.setdefault(find(n), []).append(n)
    expected = {}
    for group in members.values():
        ring = min(v for k, v in group if k == "device")
        devs = sum(1 for k, _ in group if k == "device")
        for k, v in group:
            expected[(k, v)] = (ring, devs, len(group) - devs)
    assert len(got) == len(expected)
    for r in got.itertuples():
        assert expected[(r.kind, r.node)] == (r.ring_id, r.ring_devices, r.ring_accounts)


def _auc(scores, labels):
    df = pd.DataFrame({"s": scores, "y": labels})
    df["r"] = df["s"].rank()
    pos, neg = (df.y == 1).sum(), (df.y == 0).sum()
    return (df[df.y == 1]["r"].sum() - pos * (pos + 1) / 2) / (pos * neg)


def test_abuse_score_held_out_auc(spark, data_dir):
    base = os.path.join(data_dir, "sf0.1")
    posts = read_table(spark, base, "app_log_posts")
    feats = abuse_model.device_features(app_logs.activity(posts), app_logs.events(posts)).cache()
    labelled = abuse_model.labelled(feats, read_table(spark, base, DEVICE_REVIEWS))
    fold = F.pmod(F.xxhash64("mid"), F.lit(5))
    scores, labels = [], []
    for k in range(5):
        model = abuse_model.fit(labelled.where(fold != k))
        held = abuse_model.score(model, labelled.where(fold == k)).join(labelled.select("mid", "label"), "mid")
        for r in held.collect():
            scores.append(r.score)
            labels.append(int(r.label))
    assert _auc(scores, labels) >= 0.85
    all_scores = logs.abuse_classifier(spark, base)
    assert all_scores.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    assert all_scores.count() == feats.count()


def test_forecast_is_the_mean_of_the_last_week(spark, base):
    got = commerce.hourly_order_forecast(spark, base).toPandas()
    hourly = commerce.streaming_hourly_order_amounts(spark, base).toPandas()
    last = max(hourly.create_date)
    days = sorted(d for d in set(hourly.create_date)
                  if (pd.Timestamp(last) - pd.Timestamp(d)).days < 7)
    assert len(got) == 24
    for r in got.itertuples():
        vals = [hourly[(hourly.create_date == d) & (hourly.create_hour == r.hour)].amount.sum() for d in days]
        assert math.isclose(r.forecast_amount, sum(vals) / len(vals), rel_tol=1e-9)
        assert r.forecast_date == (pd.Timestamp(last) + pd.Timedelta(days=1)).strftime("%Y-%m-%d")


def test_late_events_match_a_running_maximum(spark, base):
    got = logs.streaming_alert_late_events(spark, base).toPandas()
    ev = device_activity.decode_events(spark, base).toPandas().sort_values("post_id")
    prior = ev["ts"].cummax().shift(1)
    lag = ((prior - ev["ts"]) / 1000).clip(lower=0).fillna(0)
    late = ev[lag > 60].assign(lag=lag[lag > 60])
    exp = late.groupby(["mid", "log_date"]).size()
    assert len(got) == len(exp)
    for r in got.itertuples():
        assert exp[(r.mid, r.log_date)] == r.late_events


def test_segments_cover_every_buyer(spark, base):
    seg = commerce.buyer_segments(spark, base).toPandas()
    rfm = commerce.buyer_rfm(spark, base).toPandas()
    assert set(seg.user_id) == set(rfm.user_id) and seg.user_id.is_unique
    assert set(seg.segment) <= set(range(4))


def test_sale_report_agrees_with_its_parts(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    for keyword in ["手机", "Lumio", "no such product"]:
        rep = search.sale_report(spark, base, keyword=keyword, size=5).collect()[0]
        total = search.search_total(spark, base, keyword=keyword).collect()[0].total
        assert rep.total == total
        ages = {r.name: r.value for r in search.age_shares(spark, base, keyword=keyword).collect()}
        assert {o.name: o.value for o in rep.stat[0].options} == ages
        page = search.search_page(spark, base, keyword=keyword, size=5).collect()
        assert [d.order_detail_id for d in rep.detail] == [p.order_detail_id for p in page]


def test_recommended_items_are_the_most_used_ones_that_are_new(spark, base):
    from collections import Counter

    until = int(dt.datetime(2026, 3, 8, tzinfo=dt.timezone.utc).timestamp() * 1000)
    events = device_activity.decode_events(spark, base).select("uid", "itemid", "ts").collect()
    used = {(e.uid, e.itemid) for e in events if e.ts < until and e.uid is not None and e.itemid is not None}
    by_use = [i for i, _ in sorted(Counter(i for _, i in used).items(), key=lambda x: (-x[1], x[0]))]
    want = {(u, n + 1, i) for u in {u for u, _ in used}
            for n, i in enumerate([i for i in by_use if (u, i) not in used][:10])}
    assert {tuple(r) for r in logs.item_recommendations(spark, base).collect()} == want and want
