"""Every job that has DuckDB SQL returns the same rows as that SQL, on the
regular tables and on the small set full of nulls, copies and odd values."""

from __future__ import annotations

import os

import pytest

from shoplens.plans import commerce, device_activity, logs, search
from shoplens.plans.sql import load_all

from .oracle import assert_same

JOBS = {}
for module in (device_activity, logs, commerce, search):
    for name in dir(module):
        fn = getattr(module, name)
        if callable(fn) and getattr(fn, "__module__", None) == module.__name__:
            JOBS.setdefault(name, fn)

SQL = load_all()
JSON_COLUMNS = {"log_collector": ("value",)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_sql(spark, data_dir, name, folder):
    base = os.path.join(data_dir, folder)
    assert_same(JOBS[name](spark, base), base, SQL[name])


def test_log_collector_value_is_the_stamped_body(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    assert_same(logs.log_collector(spark, base), base, SQL["log_collector"],
                json_columns=JSON_COLUMNS["log_collector"])
