"""Connected components of a distributed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mortwx.llm.storage import saved


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Hangs neighbours of each node on the least of them: the larger ones, or the smaller ones and itself."""
    if larger:
        pairs = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        pairs = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = pairs.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    hung = pairs.join(least, "a")
    if larger:
        hung = hung.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        hung = hung.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b")))
    return hung.where("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (columns ``a`` and ``b`` of one orderable type).

    ``root`` is the least node that can be reached. Alternates the large-star and small-star
    steps until nothing moves, which takes about the logarithm of the longest path; each
    round is a few aggregations and joins, and nothing is gathered on one machine.
    """
    edges = saved(edges.where("a != b").select("a", "b").distinct())
    before = None
    while True:
        edges = saved(_star(_star(edges, True), False))
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
