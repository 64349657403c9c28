"""Joins against dimension-sized relations.

A fact table can be arbitrarily large; the region dimension, the calendar bridge
and the file inventory are not, but Spark cannot always know that from plan
statistics (a relation derived through joins looks as large as the product of
its inputs). :func:`prove_small` counts such a relation once and marks it for
broadcast only under a row bound; above the bound it stays a plain relation and
the join falls back to a shuffle join, where adaptive execution splits skewed
partitions.

Joins whose fact side is already aggregated (one row per region and period)
need no proof: both sides are small and adaptive execution picks the strategy
from the sizes it measures at run time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count broadcast to every executor. Dimension rows here are well
# under 200 bytes, so this keeps a broadcast below roughly 200 MB.
DEFAULT_BROADCAST_ROWS = 1_000_000


def prove_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when a count shows at most ``max_rows`` rows."""
    return F.broadcast(df) if df.count() <= max_rows else df


def join_small(
    large: DataFrame,
    small: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    max_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Join ``small`` onto ``large``, broadcasting ``small`` when its count allows."""
    return large.join(prove_small(small, max_rows), on=on if isinstance(on, str) else list(on), how=how)


def region_countries(nuts: DataFrame, key: str = "nuts") -> DataFrame:
    """The region dimension reduced to ``<key>, country_name`` for joining onto facts."""
    return nuts.select(F.col("nuts_code").alias(key), "country_name")


def with_country(facts: DataFrame, nuts: DataFrame, key: str = "nuts", how: str = "left") -> DataFrame:
    """Add ``country_name`` of each fact's region.

    ``how="left"`` keeps facts of unknown regions with a NULL country;
    ``how="inner"`` keeps only facts whose region is in the dimension.
    The region key is unique, so no fact is repeated. Pass a ``nuts`` already
    proven small (:func:`prove_small`) when ``facts`` are not aggregated.
    """
    return facts.join(region_countries(nuts, key), key, how)
