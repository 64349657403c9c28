"""Token totals for every context limit, from an exact histogram of document lengths."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mortwx.llm.storage import saved
from mortwx.llm.tokens import encoded, tokenizer_file

# Lengths are summed in blocks of so many, so no task sums over all of them.
BLOCK = 1024


def token_lengths(docs: DataFrame, tokenizer: str = "byte_bpe_50k.json", folder: str | None = None, text_col: str = "text") -> DataFrame:
    """``n_tokens, n_docs``: how many documents have each encoded length (NULL text: 0)."""
    source = tokenizer_file(tokenizer, folder)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [np.diff(bounds) for _, _, bounds in encoded(source, batch.column(0))]
            lengths, numbers = np.unique(np.concatenate([np.zeros(0, np.int64), *sizes]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(lengths), pa.array(numbers)], ["n_tokens", "n_docs"])

    counted = docs.select(F.col(text_col).alias("text")).mapInArrow(count, "n_tokens long, n_docs long")
    return counted.groupBy("n_tokens").agg(F.sum("n_docs").alias("n_docs"))


def context_totals(histogram: DataFrame) -> DataFrame:
    """What a context limit of each occurring length costs and keeps.

    ``n_tokens`` (the limit), ``n_docs`` (documents of that very length), ``docs_longer``
    (documents that the limit cuts), ``total_truncated`` (tokens left when every document is
    cut to the limit), ``total_fitting`` (tokens of the documents that fit whole) and
    ``quantile`` (share of documents that fit). For a limit between two lengths, take the
    next shorter row and add ``docs_longer`` for each token more. Sums run in blocks of
    lengths and over the blocks. The histogram is written once, since it is read twice and
    may stand for the encoding of all documents.
    """
    histogram = saved(histogram)
    tokens = F.col("n_tokens") * F.col("n_docs")
    histogram = histogram.withColumn("block", F.floor(F.col("n_tokens") / BLOCK))
    blocks = histogram.groupBy("block").agg(F.sum("n_docs").alias("docs"), F.sum(tokens).alias("tokens"))
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    everywhere = Window.partitionBy()

    def before(column: str) -> Column:
        return F.coalesce(F.sum(column).over(earlier), F.lit(0))

    blocks = blocks.select("block", before("docs").alias("docs_before"), before("tokens").alias("tokens_before"), F.sum("docs").over(everywhere).alias("all_docs"))
    within = Window.partitionBy("block").orderBy("n_tokens")
    fitting = F.col("docs_before") + F.sum("n_docs").over(within)
    summed = histogram.join(blocks, "block").select(
        "n_tokens", "n_docs", (F.col("all_docs") - fitting).alias("docs_longer"),
        (F.col("tokens_before") + F.sum(tokens).over(within)).alias("total_fitting"), (fitting / F.col("all_docs")).alias("quantile"),
    )
    return summed.select(
        "n_tokens", "n_docs", "docs_longer", (F.col("total_fitting") + F.col("docs_longer") * F.col("n_tokens")).alias("total_truncated"), "total_fitting", "quantile"
    )
