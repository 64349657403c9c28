"""Helpers that compare a Spark job's rows with its reference SQL on DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

from mortwx.inputs import TABLE_NAMES
from mortwx.plans.sql import reference_sql


def duck_connection(inputs_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per raw landing relation."""
    con = duckdb.connect()
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{inputs_dir}/{name}.parquet')")
    return con


def _norm(value, digits: int = 9):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return float(f"{value:.{digits}g}")
    if isinstance(value, decimal.Decimal):
        return float(f"{float(value):.{digits}g}")
    if isinstance(value, (dt.date, dt.datetime)):
        return value.isoformat()
    return value


def _key(row):
    return tuple((v is None, "" if v is None else str(type(v).__name__), v if v is not None else 0) for v in row)


def reference_rows(con, name: str, columns: list[str]) -> list[tuple]:
    rel = con.execute(reference_sql(name))
    names = [d[0].lower() for d in rel.description]
    idx = [names.index(c.lower()) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()]


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def diff(actual: list[tuple], expected: list[tuple], limit: int = 5) -> str:
    """Empty when both hold the same rows with the same multiplicities."""
    a, e = Counter(actual), Counter(expected)
    if a == e:
        return ""
    only_a = list((a - e).elements())
    only_e = list((e - a).elements())
    return (
        f"{len(actual)} rows vs {len(expected)} expected; "
        f"{len(only_a)} unexpected, e.g. {sorted(only_a, key=_key)[:limit]}; "
        f"{len(only_e)} missing, e.g. {sorted(only_e, key=_key)[:limit]}"
    )
