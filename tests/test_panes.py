"""Window activity taken from blocks of windows equals that of all events in every window."""

from __future__ import annotations

import random

import pytest
from shoplens.plans import logs


@pytest.mark.parametrize("job", [logs.device_window_activity, logs.raw_coupon_alerts, logs.coupon_alerts, logs.alert_precision])
def test_posts_are_not_shuffled_to_drop_copies(spark, sf001, job):
    plan = job(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [mid" in plan and "Aggregate [post_id" not in plan
