"""Keyed tables: merging of batches, lookups by bucket, erasure; and the jobs that rely on them."""

from __future__ import annotations

import datetime as dt
import os
import random
import re
import tempfile

import pytest

from shoplens.operators import orders, users
from shoplens.operators.users import PERSONAL
from shoplens.session import stored, stored_for_now

ONCE = {"availableNow": True}


def files(path: str) -> dict[str, bytes]:
    found = {}
    for folder, _, names in os.walk(path):
        for name in names:
            with open(os.path.join(folder, name), "rb") as file:
                found[os.path.join(folder, name)] = file.read()
    return found


def change(n: int, table: str, at: int, event: str = "INSERT", **values: str):
    """A made-up change that arrives ``at`` seconds after midnight."""
    time = dt.datetime(2026, 3, 2) + dt.timedelta(seconds=at)
    image = [[{"name": k, "value": v} for k, v in values.items()]]
    before, after = (image, None) if event == "DELETE" else (None, image)
    return (n, "shop", table, "ROWDATA", event, time, before, after, time)


def test_files_of_passing_steps_are_removed(spark):
    with stored_for_now(spark.range(5)) as rows:
        kept, files = stored(rows.where("id > 1")), [f.removeprefix("file:") for f in rows.inputFiles()]
        assert files and all(os.path.exists(f) for f in files)
    assert not any(os.path.exists(f) for f in files)
    assert kept.count() == 3
