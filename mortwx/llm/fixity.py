"""Fixity audit of web archive (WARC) replicas with hash trees.

Each record is hashed, and the hashes of neighbouring offset ranges are hashed together level
by level, up to one root for each file. Replicas whose roots agree are the same. Where they
differ, only the branches that differ are followed down, so the records of sound files are
never compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mortwx.llm.storage import saved

# Bytes of a file in one lowest range, and ranges joined in one of the next level.
RANGE_BYTES = 1 << 16
FANOUT = 16
LEVELS = 4

RECORDS = "file string, record_id string, position long, length long, digest string"


def warc_record(record_id: Column, uri: Column, body: Column) -> Column:
    """The bytes of a WARC response record with this body."""
    size = F.octet_length(body).cast("string")
    head = F.concat(F.lit("WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:"), record_id, F.lit(">\r\nWARC-Target-URI: "), uri, F.lit("\r\nContent-Length: "), size, F.lit("\r\n\r\n"))
    return F.concat(head.cast("binary"), body, F.lit("\r\n\r\n").cast("binary"))


def split_records(content: memoryview) -> Iterator[tuple[str, int, int]]:
    """(record id, start, length) of each record of an uncompressed WARC file.

    What cannot be read as a record, up to the next record's beginning, counts as one with an
    empty id, so every byte of the file belongs to a record.
    """
    data, at = bytes(content), 0
    while at < len(data):
        head = data.find(b"\r\n\r\n", at)
        fields = {}
        if data.startswith(b"WARC/", at) and head >= 0:
            lines = data[at:head].split(b"\r\n")[1:]
            fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(b":") for x in lines)}
        size = fields.get(b"content-length", b"")
        end = head + 4 + int(size) + 4 if size.isdigit() else -1
        if end < 0 or data[end - 4 : end] != b"\r\n\r\n":
            following = data.find(b"WARC/1.", at + 1)
            end = following if following >= 0 else len(data)
        yield fields.get(b"warc-record-id", b"").decode("utf-8", "replace"), at, end - at
        at = end


def record_digests(files: DataFrame) -> DataFrame:
    """``file, record_id, position, length, digest`` of every record of WARC files (``path, content``).

    ``files`` may come from ``spark.read.format("binaryFile")``. Files are told apart by name,
    so replicas may lie in different folders.
    """
    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = memoryview(content.as_buffer()) if content.is_valid else memoryview(b"")
                rows = [(name, i, a, n, hashlib.sha256(data[a : a + n]).hexdigest()) for i, a, n in split_records(data)]
                kinds = pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string()
                yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], ["file", "record_id", "position", "length", "digest"])

    return files.select(F.element_at(F.split("path", "/"), -1).alias("file"), "content").mapInArrow(digested, RECORDS)


def _tree(records: DataFrame) -> list[DataFrame]:
    """Hashes of all ranges, lowest level first (``file, node, hash``); the last level has the roots.

    A range holds a bounded number of records or ranges, but for empty records. The roots join
    what is left of a file, which grows only with files beyond the size the levels cover.
    """
    def joined(rows: DataFrame, node: Column, order: Column, value: Column) -> DataFrame:
        ordered = F.array_sort(F.collect_list(F.struct(order.alias("o"), value.alias("v"))))
        return rows.groupBy("file", node.alias("node")).agg(F.sha2(F.array_join(ordered["v"], ""), 256).alias("hash"))

    levels = [joined(records, F.floor(F.col("position") / RANGE_BYTES), F.col("position"), F.concat(F.col("position"), F.lit(":"), F.col("digest"), F.lit(";")))]
    for k in range(LEVELS):
        node = F.floor(F.col("node") / FANOUT) if k < LEVELS - 1 else F.lit(0).cast("long")
        levels.append(joined(levels[-1], node, F.col("node"), F.concat(F.col("node"), F.lit(":"), F.col("hash"), F.lit(";"))))
    return levels


def audit(first: DataFrame, second: DataFrame) -> DataFrame:
    """Records that differ between two replicas (each as from :func:`record_digests`).

    ``file, record_id, state, position, length, other_position, other_length``: ``state`` is
    ``changed`` where both replicas have the record with other bytes, ``missing`` where the
    second lacks it and ``extra`` where the first does. Records that only moved, because of
    damage before them, are sound and not listed. Equal replicas give no row.
    """
    first, second = saved(first), saved(second)
    trees = [[saved(level) for level in _tree(side)] for side in (first, second)]
    broken = None
    for level, (a, b) in enumerate(reversed(list(zip(*trees)))):
        if broken is not None:
            up = F.floor(F.col("node") / FANOUT) if level > 1 else F.lit(0).cast("long")
            a, b = (side.withColumn("up", up).join(broken.withColumnRenamed("node", "up"), ["file", "up"], "left_semi").drop("up") for side in (a, b))
        pairs = a.withColumnRenamed("hash", "a").join(b.withColumnRenamed("hash", "b"), ["file", "node"], "full")
        broken = pairs.where(~F.col("a").eqNullSafe(F.col("b"))).select("file", "node")
    broken = saved(broken)

    def inside(records: DataFrame) -> DataFrame:
        records = records.withColumn("node", F.floor(F.col("position") / RANGE_BYTES)).join(broken, ["file", "node"], "left_semi")
        return records.groupBy("file", "record_id", "digest").agg(F.min("position").alias("position"), F.min("length").alias("length"), F.count(F.lit(1)).alias("n"))

    a, b = inside(first), inside(second)
    same = ["file", "record_id", "digest", "n"]
    a, b = a.join(b, same, "left_anti").drop("digest", "n"), b.join(a, same, "left_anti").drop("digest", "n")
    b = b.withColumnsRenamed({"position": "other_position", "length": "other_length"})
    state = F.when(F.col("other_position").isNull(), "missing").when(F.col("position").isNull(), "extra").otherwise("changed")
    return a.join(b, ["file", "record_id"], "full").select("file", "record_id", state.alias("state"), "position", "length", "other_position", "other_length")
