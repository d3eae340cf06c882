"""DuckDB SQL that states what a query returns, one ``<query>.sql`` file
each, over views named after the tables. Tests compare the Spark jobs with
these statements on the same Parquet files."""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def load(name: str) -> str:
    return (HERE / f"{name}.sql").read_text(encoding="utf-8")


def load_all() -> dict[str, str]:
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(HERE.glob("*.sql"))}
