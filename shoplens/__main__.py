"""Run one named job and write its result as Parquet.

    python -m shoplens JOB BASE OUT [--master local[8]] [--param name=value ...]
    python -m shoplens --list

BASE is the folder holding ``<table>.parquet``; OUT receives the result
(overwritten). Parameters are passed to the job as keyword arguments, for
example ``--param date=2026-03-05 --param keyword=手机``; integers are
converted.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from shoplens.plans import commerce, dashboard, device_activity, logs, search
from shoplens.session import build_session


def jobs() -> dict:
    found = {}
    for module in (device_activity, logs, commerce, dashboard, search):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "base"]:
                found[name] = fn
    return found


def _value(text: str):
    try:
        return int(text)
    except ValueError:
        return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shoplens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("base", nargs="?")
    parser.add_argument("out", nargs="?")
    parser.add_argument("--master")
    parser.add_argument("--param", action="append", default=[])
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    table = jobs()
    if args.list or not args.job:
        for name, fn in sorted(table.items()):
            summary = (fn.__doc__ or "").strip().splitlines()
            print(f"{name}: {summary[0] if summary else ''}")
        return
    if args.job not in table or not args.base or not args.out:
        parser.error("give a known JOB, BASE and OUT (see --list)")
    params = dict(p.split("=", 1) for p in args.param)
    already_running = SparkSession.getActiveSession() is not None
    spark = build_session(master=args.master, app_name=f"shoplens-{args.job}")
    result = table[args.job](spark, args.base, **{k: _value(v) for k, v in params.items()})
    result.write.mode("overwrite").parquet(args.out)
    if not already_running:
        spark.stop()


if __name__ == "__main__":
    main()
