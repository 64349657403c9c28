"""Vectors of whole numbers, packed many to a row, and exact products of them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Vectors in one packed row.
BLOCK = 2048
# Components are below 2**LIMIT_BITS in size, so that no product of two vectors overflows.
LIMIT_BITS = 27


def usable(vector: str) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    ok = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(F.col(vector).isNotNull() & ok, F.lit(False))


def whole_numbers(column: pa.Array | pa.ChunkedArray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Matrix of ``floor(scale * x)`` of a list column, shorter vectors filled up with zeros, and
    the length of each."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = np.diff(column.offsets.to_numpy())
    values = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    if len(values) and np.abs(values).max() >= 1 << LIMIT_BITS:
        raise OverflowError(f"vector component of {(1 << LIMIT_BITS) / scale:g} or more in size")
    matrix = np.zeros((len(sizes), int(sizes.max(initial=0))), np.int64)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = values
    return matrix, sizes


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of two integer matrices; missing components are zeros."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    if width * int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0)) < 1 << 53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


def unpacked(data: bytes, rows: int) -> np.ndarray:
    return np.frombuffer(data, np.int32).reshape(rows, -1).astype(np.int64) if rows else np.zeros((0, 0), np.int64)


def filled_batches(batches: Iterator[pa.RecordBatch], rows: int = BLOCK) -> Iterator[pa.Table]:
    """The rows of a task in tables of ``rows`` rows, the last one smaller."""
    held, count = [], 0
    for batch in batches:
        while count + batch.num_rows >= rows:
            held.append(batch.slice(0, rows - count))
            yield pa.Table.from_batches(held).combine_chunks()
            batch, held, count = batch.slice(held[-1].num_rows), [], 0
        if batch.num_rows:
            held.append(batch)
            count += batch.num_rows
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def selected_vectors(table: DataFrame, vector: str, *keep: str) -> DataFrame:
    """Rows with a usable vector, as doubles under the name ``vector``."""
    return table.where(usable(vector)).select(*keep, F.col(vector).cast("array<double>").alias("vector"))


def pack(matrix: np.ndarray) -> bytes:
    """A matrix in two or four bytes a component, led by that number."""
    size = 2 if np.abs(matrix).max(initial=0) < 1 << 15 else 4
    return bytes([size]) + matrix.astype(f"<i{size}").tobytes()


def unpack(data: bytes, rows: int) -> np.ndarray:
    return np.frombuffer(data, f"<i{data[0]}", offset=1).reshape(rows, -1).astype(np.int64)
