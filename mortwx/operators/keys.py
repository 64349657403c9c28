"""Primary-key rules for the stored tables, enforced before anything is written."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class KeyViolation(ValueError):
    """Raised when rows about to be stored break their table's key rule."""


@dataclass(frozen=True)
class KeyReport:
    table: str
    rows: int
    repeated_keys: int
    null_keys: int
    too_long: int

    @property
    def ok(self) -> bool:
        return self.repeated_keys == 0 and self.null_keys == 0 and self.too_long == 0


def key_report(
    df: DataFrame,
    key: Sequence[str],
    table: str = "table",
    max_lengths: Mapping[str, int] | None = None,
) -> KeyReport:
    """Count key repeats, NULL keys and over-long key texts in one aggregation job.

    Partial aggregation runs per partition, so only one row per distinct key
    crosses the shuffle, and only one summary row reaches the driver.
    """
    max_lengths = dict(max_lengths or {})
    too_long = F.lit(False)
    for name, limit in max_lengths.items():
        too_long = too_long | F.coalesce(F.length(name) > limit, F.lit(False))
    any_null = F.lit(False)
    for name in key:
        any_null = any_null | F.col(name).isNull()
    per_key = df.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n"),
        F.max(too_long.cast("int")).alias("long"),
    )
    summary = per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
        F.count(F.when((F.col("n") > 1) & ~any_null, True)).alias("repeated"),
        F.coalesce(F.sum(F.when(any_null, F.col("n"))), F.lit(0)).alias("nulls"),
        F.coalesce(F.sum(F.when(F.col("long") == 1, F.col("n"))), F.lit(0)).alias("long"),
    ).first()
    return KeyReport(table, int(summary["rows"]), int(summary["repeated"]), int(summary["nulls"]), int(summary["long"]))


def require_key(
    df: DataFrame,
    key: Sequence[str],
    table: str = "table",
    max_lengths: Mapping[str, int] | None = None,
) -> KeyReport:
    """Raise :class:`KeyViolation` unless every key is present, unique and short enough."""
    report = key_report(df, key, table, max_lengths)
    if not report.ok:
        raise KeyViolation(
            f"{table}: key ({', '.join(key)}) broken: {report.repeated_keys} repeated keys, "
            f"{report.null_keys} rows with a NULL key, {report.too_long} rows with an over-long key"
        )
    return report
