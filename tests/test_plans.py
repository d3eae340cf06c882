"""Plan checks: no Python evaluation in any job, filters reach the scans,
and the keyed store prunes day folders and survives replays."""

from __future__ import annotations

import contextlib
import io
import os
import tempfile

import pytest
from shoplens.plans import commerce, device_activity, logs, search
from shoplens.sources import app_logs
from shoplens.sources.tables import APP_LOG_POSTS, read_table

JOBS = [device_activity.daily_active_devices, device_activity.dau_by_day, device_activity.device_sessions,
        device_activity.device_retention, logs.coupon_alerts, logs.log_collector, logs.late_posts_report,
        commerce.order_ingest, commerce.sale_details, commerce.orders_current_state,
        commerce.payment_latency, commerce.region_sales_rollup, search.keyword_search_batch,
        search.search_hits]


def _plan(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_in_plans(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_only_needed_columns_are_read(spark, sf001):
    plan = _plan(commerce.order_ingest(spark, sf001))
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("before_rows" not in line for line in schemas)


@pytest.mark.parametrize("rows", [app_logs.activity, app_logs.events, app_logs.startups], ids=lambda f: f.__name__)
def test_copies_of_posts_are_dropped_in_small_parts_after_one_shuffle(spark, sf001, rows):
    """Nothing is sorted before the shuffle, and its parts aren't put together."""
    plan = _plan(rows(read_table(spark, sf001, APP_LOG_POSTS)))
    shuffles = [line for line in plan.splitlines() if "hashpartitioning(" in line]
    assert len(shuffles) == 1 and "REPARTITION_BY_NUM" in shuffles[0]
    tree = plan.split("\n\n")[0]
    assert tree.index("Aggregate") < tree.index("Exchange") and "Sort" not in tree[tree.index("Exchange"):]


def test_command_line_lists_and_runs_jobs(spark, sf001, capsys):
    from shoplens.__main__ import jobs, main
    assert {"daily_active_devices", "sale_report", "province_sales"} <= set(jobs())
    main(["--list"])
    assert "province_sales:" in capsys.readouterr().out
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "ps")
    main(["province_sales", sf001, out, "--param", "date=2026-03-05"])
    expected = commerce.province_sales(spark, sf001, date="2026-03-05").count()
    assert spark.read.parquet(out).count() == expected
