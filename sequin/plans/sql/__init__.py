"""Reference SQL for the detectors, written as plain joins over the stored tables.

Each ``<name>.sql`` states what the job of the same name returns, in DuckDB's
dialect, over views named after the tables (``login_events``, ``transaction_events``,
...).  The tests run both and compare them row for row.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
