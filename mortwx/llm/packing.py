"""Packing tokenized documents into training sequences of one length, as few as possible.

Documents longer than a sequence are cut into full sequences and one shorter first piece.
The pieces are dealt into groups, and each group is packed best-fit decreasing. Dual-feasible
functions bound from below how many sequences any packing of the group needs. A group that
meets its bound is certified, and only its emptiest sequence is opened again; one with a gap
opens all loosely filled ones. The pieces of opened sequences are mixed into new groups, as
many as their number asks for, and are packed again, until one group holds them all or
another round saves no sequence.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mortwx.llm.storage import saved
from mortwx.llm.tokens import encoded, tokenizer_file

# Pieces that one task packs.
GROUP_PIECES = 50_000
# Sequences of a group with a gap are opened again when this share of them is free.
LOOSE = 1 / 64

PIECES = "row long, doc_id long, piece int, start long, length long, ids_crc32 long"


def lower_bound(lengths: np.ndarray, size: int) -> int:
    """A number of sequences that no packing of ``lengths`` can go below.

    The best of two families of dual-feasible functions: one counts pieces longer than
    ``size - e`` as full and those shorter than ``e`` as nothing, the other rounds lengths to
    k-ths of a sequence.
    """
    counts = np.bincount(lengths, minlength=size + 1).astype(np.int64)
    at = np.arange(size + 1)
    number, total = np.cumsum(counts), np.cumsum(counts * at)
    e = np.arange(1, size // 2 + 1)
    best = max(total[-1], int(np.max((number[-1] - number[size - e]) * size + total[size - e] - total[e - 1], initial=0)))
    best = -(-best // size)
    for k in range(1, 33):
        exact = (k + 1) * at % size == 0
        parts = np.where(exact, k * at, (k + 1) * at // size * size)  # of k * size
        best = max(best, -(-int((counts * parts).sum()) // (k * size)))
    return int(best)


def best_fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(sequence, offset) of each piece, and how full each sequence is, longest pieces first."""
    order = np.argsort(-lengths, kind="stable")
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_by_free: list[list[int]] = [[] for _ in range(size + 1)]
    some = 0  # bit k is set when a sequence has k places free
    filled: list[int] = []
    for piece, length in zip(order.tolist(), lengths[order].tolist()):
        fits = some >> length << length
        if fits:
            free = (fits & -fits).bit_length() - 1
            best = open_by_free[free].pop()
            if not open_by_free[free]:
                some ^= 1 << free
        else:
            free, best = size, len(filled)
            filled.append(0)
        sequence[piece], offset[piece] = best, size - free
        filled[best] += length
        if free - length:
            open_by_free[free - length].append(best)
            some |= 1 << (free - length)
    return sequence, offset, np.array(filled, np.int64)


def token_pieces(docs: DataFrame, source: str, end_id: int, size: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of each document's ids, ``end_id`` included, with their checksum."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for first, ids, bounds in encoded(source, batch.column(2)):
                for k, (a, b) in enumerate(zip(bounds, bounds[1:])):
                    own = np.append(ids[a:b], end_id).astype("<u4")
                    ends = [*range((len(own) - 1) % size + 1, len(own) + 1, size)]
                    rows += [(first + k, n, s, e - s, zlib.crc32(own[s:e])) for n, (s, e) in enumerate(zip([0, *ends], ends))]
            which = pa.array([r[0] for r in rows], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(which), batch.column(1).take(which), *[pa.array([r[k] for r in rows], pa.int32() if k == 1 else pa.int64()) for k in range(1, 5)]],
                ["row", "doc_id", "piece", "start", "length", "ids_crc32"],
            )

    docs = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return docs.mapInArrow(cut, PIECES)


def _packed(size: int, last: bool) -> Callable:
    """Packs one group; ``open`` marks the pieces of sequences that the next round packs again."""

    def packed(group: pa.Table) -> pa.Table:
        lengths = group["length"].to_numpy()
        sequence, offset, filled = best_fit(lengths, size)
        free = size - filled
        if last:
            again = np.zeros(len(filled), bool)
        elif len(filled) == lower_bound(lengths, size):
            again = (free > 0) & (np.arange(len(filled)) == free.argmax())
        else:
            again = free > LOOSE * size
        number = group["number"][0].as_py()
        columns = {"sequence_id": pa.array(number + sequence), "offset": pa.array(offset), "open": pa.array(again[sequence])}
        for name, values in columns.items():
            group = group.append_column(name, values)
        return group.drop_columns(["group", "number"])

    return packed


def pack(pieces: DataFrame, size: int, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to ``pieces`` (as from :func:`token_pieces`).

    Every piece is placed once; the pieces of a sequence follow each other without gaps.
    """
    pieces = saved(pieces)
    full = pieces.where(F.col("length") == size)
    done = full.withColumn("sequence_id", -1 - F.monotonically_increasing_id()).withColumn("offset", F.lit(0).cast("long"))
    left = pieces.where(F.col("length") < size)
    count, before, turn = left.count(), None, 0
    while True:
        groups = max(1, -(-count // group_pieces))
        group = F.pmod(F.xxhash64("row", "piece", F.lit(turn)), F.lit(groups))
        numbered = left.withColumn("group", group).withColumn("number", F.lit(turn << 56) + F.col("group") * (1 << 28))
        packed = saved(numbered.groupBy("group").applyInArrow(_packed(size, groups == 1), f"{PIECES}, sequence_id long, offset long, open boolean"))
        first = F.col("offset") == 0  # one piece of each sequence
        now = packed.agg(F.count_if(first).alias("used"), F.count_if("open").alias("count"), F.count_if(F.col("open") & first).alias("open")).first()
        if not now["count"] or before is not None and now["used"] >= before:
            return done.union(packed.drop("open"))
        done = done.union(packed.where("not open").drop("open"))
        left = packed.where("open").drop("open", "sequence_id", "offset")
        count, before, turn = now["count"], now["open"], turn + 1


def packed_documents(
    docs: DataFrame, tokenizer: str = "byte_bpe_50k.json", end_id: int = 0, size: int = 2048, folder: str | None = None,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Where each piece of each document goes:
    ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    A NULL or empty text is its end id alone; rows that repeat an id are packed one by one;
    other columns are ignored. :func:`sequences` turns the places into token ids.
    """
    return pack(token_pieces(docs, tokenizer_file(tokenizer, folder), end_id, size, id_col, text_col), size).drop("row")


def sequences(docs: DataFrame, places: DataFrame, tokenizer: str = "byte_bpe_50k.json", end_id: int = 0, folder: str | None = None) -> DataFrame:
    """``sequence_id, ids``: the token ids of each packed sequence, for documents with unique ids."""
    source = tokenizer_file(tokenizer, folder)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = [np.append(ids[a:b], end_id).astype(np.int32) for _, ids, bounds in encoded(source, batch.column(1)) for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lists, pa.list_(pa.int32()))], ["doc_id", "ids"])

    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(encode, "doc_id long, ids array<int>")
    part = F.struct("offset", F.expr("slice(ids, int(start) + 1, int(length))").alias("ids"))
    return places.join(ids, "doc_id").groupBy("sequence_id").agg(F.flatten(F.array_sort(F.collect_list(part))["ids"]).alias("ids"))
