"""DuckDB statements that state what a query returns, used to test the Spark plans.

Each ``sql/<query>.sql`` file holds one statement over the raw tables,
registered as views under their own names.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str | None:
    res = resources.files("carebase.plans").joinpath("sql", f"{name}.sql")
    return res.read_text() if res.is_file() else None


def available() -> list[str]:
    folder = resources.files("carebase.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
