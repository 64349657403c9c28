"""Reference SQL for the jobs, in DuckDB's dialect.

Each ``<job>.sql`` file states what the job of that name returns, over views
named after the raw landing relations (``landed_files``, ``death_series``,
``weather_rows``, ``region_sheet``, ``calendar_span``). ``base.sql`` derives
the stored tables from them once, as common table expressions shared by all
statements. The tests run these statements on DuckDB and compare their rows
with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(
        p.name[:-4]
        for p in resources.files(__name__).iterdir()
        if p.name.endswith(".sql") and p.name != "base.sql"
    )


def statement(body: str) -> str:
    """A complete statement: the shared definitions, then ``body``."""
    return f"WITH\n{_read('base')}\nSELECT * FROM (\n{body}\n) AS reference"


def reference_sql(name: str) -> str:
    """The statement of the job called ``name``."""
    return statement(_read(name))
