"""Token-id files: entropy-coded segments that decode in parallel.

A segment holds the ids of some documents in order. One frequency table, scaled to a power
of two, is shared by all its blocks. Each block is an independent stream of a range
asymmetric numeral system with 64-bit states and 32-bit words; all blocks advance together,
so coding is a short loop over whole arrays. The header keeps a checkpoint per block (its
final state and where its words begin) and checksums of the ids and of the words, so blocks
can be decoded anywhere and damage is noticed.

Segments are stored as binary rows of a Parquet table in document order: any store that
Spark writes to will do, and only segments of finished tasks become visible.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mortwx.llm.tokens import encoded, tokenizer_file

MAGIC = b"TIDS1\x00\x00\x00"
SCALE_BITS = 22
BLOCK_IDS = 512
# Ids after which a task closes a segment; one longer document still stays whole.
SEGMENT_IDS = 1 << 21

_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)
_SCALE = np.uint64(SCALE_BITS)
_HEADER = struct.Struct("<8sQQIII")


def scaled(counts: np.ndarray) -> np.ndarray:
    """Frequencies of at least 1 in proportion to ``counts`` that add up to the scale."""
    whole = 1 << SCALE_BITS
    if len(counts) > whole:
        raise ValueError(f"more than {whole} different ids in one segment")
    found = np.maximum(1, counts * whole // counts.sum())
    over = int(found.sum()) - whole
    order = np.argsort(-found, kind="stable")
    while over > 0:  # only ids held at 1 from below can push the sum over
        take = np.minimum(found[order] - 1, -(-over * found[order] // found.sum()))
        take -= np.maximum(0, np.cumsum(take) - over).clip(max=take)
        found[order] -= take
        over -= int(take.sum())
    found[order[0]] -= over
    return found


def encode_ids(ids: np.ndarray) -> bytes:
    """``ids`` (below 2**32) as one segment."""
    table = pa.array(ids.astype(np.uint32)).dictionary_encode()
    symbols, coded = table.dictionary.to_numpy(), table.indices.to_numpy()
    counts = np.bincount(coded, minlength=len(symbols))
    blocks = -(-len(ids) // BLOCK_IDS)
    freqs = scaled(counts) if len(ids) else counts
    begins = (np.cumsum(freqs) - freqs).astype(np.uint64)
    steps = freqs.astype(np.uint64)
    states = np.full(blocks, _LOW, np.uint64)
    words = np.zeros((BLOCK_IDS, blocks), np.uint32)
    given = np.zeros((BLOCK_IDS, blocks), bool)
    for k in range(BLOCK_IDS - 1, -1, -1):
        now = coded[k::BLOCK_IDS]  # the last block may be shorter
        state, freq = states[: len(now)], steps[now]
        full = state >= freq << np.uint64(63 - SCALE_BITS)
        words[k, : len(now)][full] = (state[full] & np.uint64(0xFFFFFFFF)).astype(np.uint32)
        given[k, : len(now)] = full
        state = np.where(full, state >> _WORD, state)
        whole = state // freq
        states[: len(now)] = (whole << _SCALE) + (state - whole * freq) + begins[now]
    stream = words.T[given.T]
    checks = zlib.crc32(ids.astype("<u4").tobytes()), zlib.crc32(stream.astype("<u4").tobytes())
    header = _HEADER.pack(MAGIC, len(ids), len(symbols), BLOCK_IDS, *checks)
    parts = symbols.astype("<u4"), freqs.astype("<u4"), states.astype("<u8"), given.sum(axis=0).astype("<u4"), stream.astype("<u4")
    return header + b"".join(x.tobytes() for x in parts)


def decode_ids(segment: bytes, first_block: int = 0, last_block: int | None = None) -> np.ndarray:
    """The ids of a segment, or of some of its blocks; a damaged segment raises ValueError."""
    magic, count, distinct, block_ids, ids_check, words_check = _HEADER.unpack_from(segment)
    if magic != MAGIC:
        raise ValueError("not a token-id segment")
    blocks, at = -(-count // block_ids), _HEADER.size

    def part(kind: str, number: int) -> np.ndarray:
        nonlocal at
        values = np.frombuffer(segment, kind, number, at)
        at += values.nbytes
        return values

    symbols, freqs, states, sizes = part("<u4", distinct), part("<u4", distinct).astype(np.uint64), part("<u8", blocks), part("<u4", blocks)
    stream = part("<u4", int(sizes.sum()))
    if zlib.crc32(stream.tobytes()) != words_check:
        raise ValueError("the words of a token-id segment are damaged")
    last_block = blocks if last_block is None else min(last_block, blocks)
    if first_block >= last_block:
        return np.zeros(0, np.uint32)
    begins = np.cumsum(freqs) - freqs
    slots = np.repeat(np.arange(distinct, dtype=np.uint32), freqs.astype(np.int64))
    next_word = (np.cumsum(sizes, dtype=np.int64) - sizes)[first_block:last_block]
    states = states[first_block:last_block].astype(np.uint64)
    stream = np.append(stream, np.uint32(0))
    ids = np.zeros((len(states), block_ids), np.uint32)
    short = count - (blocks - 1) * block_ids if last_block == blocks else block_ids
    for k in range(block_ids):
        if k == short:
            states, next_word = states[:-1], next_word[:-1]
        low = states & np.uint64((1 << SCALE_BITS) - 1)
        now = slots[low]
        ids[: len(now), k] = symbols[now]
        states = freqs[now] * (states >> _SCALE) + low - begins[now]
        empty = states < _LOW
        states = np.where(empty, states << _WORD | stream[next_word].astype(np.uint64), states)
        next_word = next_word + empty
    ids = ids.ravel()[: (len(ids) - 1) * block_ids + short]
    if last_block - first_block == blocks and zlib.crc32(ids.astype("<u4").tobytes()) != ids_check:
        raise ValueError("the ids of a token-id segment are damaged")
    return ids


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str = "word_bpe_49k.json", end_id: int = 1, folder: str | None = None,
    id_col: str = "doc_id", text_col: str = "text",
) -> None:
    """Encodes all documents, each followed by ``end_id``, and writes them to ``path`` by ascending id.

    A NULL or empty text is its end id alone. Documents with a NULL id come first; those that
    repeat an id stand together, ordered by text hash.
    """
    source = tokenizer_file(tokenizer, folder)
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []
        names: list = []
        sizes: list[int] = []
        number = 0

        def closed() -> pa.RecordBatch:
            columns = [pa.array([number], pa.int64()), pa.array([names], pa.list_(pa.int64())), pa.array([sizes], pa.list_(pa.int64())), pa.array([encode_ids(np.concatenate(waiting))], pa.binary())]
            return pa.RecordBatch.from_arrays(columns, ["segment", "doc_ids", "sizes", "data"])

        for batch in batches:
            for first, ids, bounds in encoded(source, batch.column(1)):
                waiting.append(np.insert(ids, bounds[1:], end_id))
                names += batch.column(0)[first : first + len(bounds) - 1].to_pylist()
                sizes += (np.diff(bounds) + 1).tolist()
                if sum(map(len, waiting)) >= SEGMENT_IDS:
                    yield closed()
                    waiting, names, sizes, number = [], [], [], number + 1
        if waiting:
            yield closed()

    keys = ["doc_id", F.xxhash64("text")]
    ordered = docs.repartitionByRange(parts, *keys).sortWithinPartitions(*keys)
    coded = ordered.mapInArrow(segments, "segment long, doc_ids array<long>, sizes array<long>, data binary")
    coded.select(F.spark_partition_id().alias("part"), "*").write.option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, ids`` of every document of ``path``; ``start`` counts the ids before it."""
    stored = spark.read.parquet(path)
    order = Window.orderBy("part", "segment").rowsBetween(Window.unboundedPreceding, -1)
    sizes = stored.select("part", "segment", F.aggregate("sizes", F.lit(0).cast("long"), lambda a, x: a + x).alias("n"))
    before = sizes.select("part", "segment", F.coalesce(F.sum("n").over(order), F.lit(0)).alias("before"))

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for names, sizes, data, first in zip(*batch.columns):
                ids = decode_ids(data.as_buffer())
                bounds = np.concatenate([[0], np.cumsum(sizes.values.to_numpy())])
                for a in range(0, len(bounds) - 1, 4096):
                    cut = bounds[a : a + 4097]
                    lists = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(cut) - 1, [None, pa.py_buffer(4 * (cut - cut[0])), pa.py_buffer(ids[cut[0] : cut[-1]].astype("<u4"))])
                    columns = [names.values[a : a + len(cut) - 1], pa.array(cut[:-1] + first.as_py()), lists.cast(pa.binary())]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "ids"])

    joined = stored.join(before, ["part", "segment"]).select("doc_ids", "sizes", "data", "before")
    return joined.mapInArrow(decoded, "doc_id long, start long, ids binary")
