"""Removal of strings that an earlier document already has, byte by byte and exactly.

The texts are parsed into phrases at triggers: the places where a rolling hash is least in
the span of bytes that a repeat must have. Equal strings hold equal triggers, so repeated
text falls into equal phrases wherever it stands, and a phrase overlaps the next one so far
that every span lies in one phrase (the parse is prefix-free). Then:

0. A document with the text of an earlier one loses all of it and takes no further part.
1. Triggers are counted over the documents. Phrases of a trigger that only one document
   has cannot repeat; a filter of fixed size keeps most of them out of what follows.
2. The dictionary holds each remaining phrase once, with the first document that has it.
   Every later document loses the phrase whole.
3. Different phrases with a common trigger may still share some spans. Their suffixes are
   put in order, which brings equal spans together, and each phrase learns which of its
   spans an earlier document has.
4. The spans are joined to the documents and cut out. Only texts that may lose something
   travel for that.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mortwx.llm import words
from mortwx.llm.storage import saved
from mortwx.operators.joins import prove_small

# Bytes hashed for a trigger; less than a span.
GRAM = 20
# Bits of a trigger that are not counted.
LOW_BITS = np.uint64(24)
# Size of the filters that keep lone phrases out, in bits: 16 MB each.
FILTER_BITS = 27
# Each value marks a bit for each of these. Triggers are least hashes, so their own high bits are mostly zeros.
FILTER_FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
# Suffixes of one trigger's phrases that one task sorts; more are compared by distributed grouping.
TRIGGER_SUFFIXES = 200_000
# Suffixes that are sorted together.
SORTED_SUFFIXES = 100_000
# Texts parsed at once, in bytes.
SLICE_BYTES = 1 << 18
# Exact copies that are told to all tasks; with more, the documents without them are written once.
BROADCAST_COPIES = 2_000_000


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbours."""
    reach, out = 1, values
    while 2 * reach <= width:
        out = np.minimum(out[:-reach], out[reach:])
        reach *= 2
    return np.minimum(out[: len(values) - width + 1], out[width - reach :]) if reach < width else out


def phrases(data: np.ndarray, offsets: np.ndarray, span: int) -> tuple[np.ndarray, ...]:
    """Per phrase: text, first byte in it, number of spans, trigger hash, phrase hash."""
    count = len(data) - span + 1
    if count <= 0:
        return tuple(np.zeros(0, kind) for kind in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    prefixes = words.prefix_hashes(data)
    at = np.arange(len(data) - GRAM + 1)
    least = _least(words.run_hashes(prefixes, at, at + GRAM), span - GRAM + 1)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:count]
    starts = np.flatnonzero(at[:count] + span <= offsets[1:][text])
    new = np.ones(len(starts), bool)
    new[1:] = (least[starts[1:]] != least[starts[:-1]]) | (starts[1:] != starts[:-1] + 1)
    first = np.flatnonzero(new)
    begin, number = starts[first], np.diff(np.append(first, len(starts)))
    text = text[begin]
    return text, begin - offsets[text], number, least[begin], words.run_hashes(prefixes, begin, begin + number + span - 1)


def _slots(values: np.ndarray, factor: int) -> np.ndarray:
    return (values * np.uint64(factor) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def _filter(keys: DataFrame) -> np.ndarray:
    """A bit for each slot: whether one of ``keys`` (one column of hashes) falls there."""
    parts = 16

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
        for batch in batches:
            if batch.num_rows:
                values = batch.column(0).to_numpy().view(np.uint64)
                slots = np.unique(np.concatenate([_slots(values, factor) for factor in FILTER_FACTORS]))
                first = np.flatnonzero(np.diff(slots >> 3, prepend=-1))
                held[slots[first] >> 3] |= np.bitwise_or.reduceat((128 >> (slots & 7)).astype(np.uint8), first)
        blobs = [zlib.compress(x.tobytes(), 1) for x in np.split(held, parts)]
        yield pa.RecordBatch.from_arrays([pa.array(range(parts), pa.int32()), pa.array(blobs)], ["part", "bits"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, blob in zip(batch.column(0).to_pylist(), batch.column(1)):
                held[part] = held.get(part, np.uint8(0)) | np.frombuffer(zlib.decompress(blob.as_buffer()), np.uint8)
        yield pa.RecordBatch.from_arrays([pa.array(list(held), pa.int32()), pa.array([zlib.compress(x.tobytes(), 1) for x in held.values()], pa.binary())], ["part", "bits"])

    bits = np.zeros((parts, (1 << FILTER_BITS) // 8 // parts), np.uint8)
    marked = keys.mapInArrow(mark, "part int, bits binary").repartition(parts, "part")
    for part, blob in marked.mapInArrow(join, "part int, bits binary").collect():
        bits[part] = np.frombuffer(zlib.decompress(bytes(blob)), np.uint8)
    return bits.ravel()


def _passes(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    found = np.ones(len(values), bool)
    for factor in FILTER_FACTORS:
        slots = _slots(values, factor)
        found &= (bits[slots >> 3] >> (7 - (slots & 7)).astype(np.uint8) & 1).astype(bool)
    return found


def _may_match(rows: DataFrame, key: str, bits) -> DataFrame:
    """``rows`` without most of those whose ``key`` is not in a filter, so that a join moves less."""
    place = rows.columns.index(key)

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_passes(bits.value, batch.column(place).to_numpy().view(np.uint64))))

    return rows.mapInArrow(chosen, rows.schema)


def _triggers(span: int) -> Callable:
    """Each trigger of a document once, without its low bits, so that fewer bytes travel."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in words.slices(batch.column(1), SLICE_BYTES):
                text, _, _, trigger, _ = phrases(data, offsets, span)
                trigger = trigger >> LOW_BITS
                order = np.lexsort((trigger, text))
                text, trigger = text[order], trigger[order]
                once = np.ones(len(text), bool)
                once[1:] = (text[1:] != text[:-1]) | (trigger[1:] != trigger[:-1])
                yield pa.RecordBatch.from_arrays([pa.array(trigger[once].view(np.int64))], ["trigger"])

    return found


def _places(span: int, repeated) -> Callable:
    """Where phrases with a repeated trigger stand."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, data, offsets in words.slices(batch.column(1), SLICE_BYTES):
                text, start, number, trigger, phrase = phrases(data, offsets, span)
                keep = _passes(repeated.value, trigger >> LOW_BITS)
                rows = pa.array(first + text[keep])
                columns = [batch.column(0).take(rows), batch.column(2).take(rows), *[pa.array(x[keep].view(np.int64)) for x in (start, number, trigger, phrase)]]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "version", "start", "number", "trigger", "phrase"])

    return found


def _dictionary(span: int, wanted) -> Callable:
    """The bytes of wanted phrases, once per slice of texts."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in words.slices(batch.column(1), SLICE_BYTES):
                text, start, number, _, phrase = phrases(data, offsets, span)
                keep = np.flatnonzero(_passes(wanted.value, phrase))
                _, once = np.unique(phrase[keep], return_index=True)
                keep = keep[once]
                begin, raw = offsets[text[keep]] + start[keep], data.tobytes()
                strings = [raw[a:b] for a, b in zip(begin.tolist(), (begin + number[keep] + span - 1).tolist())]
                yield pa.RecordBatch.from_arrays([pa.array(phrase[keep].view(np.int64)), pa.array(strings, pa.binary())], ["phrase", "string"])

    return found


def earlier_spans(strings: list[bytes], firsts: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(string, first span, number of spans) of the spans that a string with a lesser first document has.

    Sorts all suffixes by their first ``span`` bytes; equal ones then stand together.
    """
    sizes = np.array([len(s) for s in strings])
    numbers = sizes - span + 1
    owner = np.repeat(np.arange(len(strings)), numbers)
    inner = np.arange(len(owner)) - np.repeat(np.cumsum(numbers) - numbers, numbers)
    data = np.frombuffer(b"".join(strings) + bytes(8), np.uint8)
    begin = (np.cumsum(sizes) - sizes)[owner] + inner
    heads = np.lib.stride_tricks.sliding_window_view(data, 8)
    keys = [heads[begin + k].copy().view(">u8").ravel().astype(np.uint64) for k in [*range(0, span - 8, 8), span - 8]]
    order = np.lexsort(keys[::-1])
    new = np.zeros(len(order), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[order[1:]] != key[order[:-1]]
    groups = np.flatnonzero(new)
    least = np.repeat(np.minimum.reduceat(firsts[owner[order]], groups), np.diff(np.append(groups, len(order)))) if len(order) else firsts[:0]
    known = np.zeros(len(order), bool)
    known[order] = least < firsts[owner[order]]
    return _runs(owner[known], inner[known])


def _runs(owner: np.ndarray, inner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (inner[1:] != inner[:-1] + 1)
    first = np.flatnonzero(new)
    return owner[first], inner[first], np.diff(np.append(first, len(owner)))


def _suffix_order(span: int) -> Callable:
    def compared(group: pa.Table) -> pa.Table:
        which, start, number = earlier_spans(group["string"].to_pylist(), group["first_id"].to_numpy(), span)
        return pa.table({"phrase": group["phrase"].take(pa.array(which)), "inner": pa.array(start), "spans": pa.array(number)})

    return compared


def _span_rows(span: int, wanted=None) -> Callable:
    """The spans of each phrase as rows with a digest of 128 bits; only those that ``wanted`` may hold, if given."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for phrase, first, string in zip(*(c.to_pylist() for c in batch.columns)):
                for begin in range(0, len(string) - span + 1, SLICE_BYTES):
                    inner = np.arange(begin, min(begin + SLICE_BYTES, len(string) - span + 1))
                    digests = b"".join(hashlib.blake2b(string[k : k + span], digest_size=16).digest() for k in inner.tolist())
                    high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
                    if wanted:
                        keep = _passes(wanted.value, high.view(np.uint64))
                        inner, high, low = inner[keep], high[keep], low[keep]
                    columns = [np.full(len(inner), phrase), np.full(len(inner), first), inner, high, low]
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["phrase", "first_id", "inner", "high", "low"])

    return found


def _compared_by_digest(strings: DataFrame, span: int) -> DataFrame:
    """``phrase, inner, spans`` of the spans that a phrase with a lesser first document has.

    For phrases whose trigger has more suffixes than one task should sort. Digests are computed
    twice and kept nowhere: first to find those that repeat, then to place only these.
    """
    schema = "phrase long, first_id long, inner long, high long, low long"
    ends = strings.mapInArrow(_span_rows(span), schema).groupBy("high", "low").agg(F.min("first_id").alias("least"), F.max("first_id").alias("most"))
    repeats = saved(ends.where("least < most").drop("most"))
    wanted = strings.sparkSession.sparkContext.broadcast(_filter(repeats.select("high")))
    rows = strings.mapInArrow(_span_rows(span, wanted), schema)
    return rows.join(prove_small(repeats), ["high", "low"]).where("least < first_id").select("phrase", "inner", F.lit(1).cast("long").alias("spans"))


def _cut(span: int, others=None) -> Callable:
    """Counts and hash of each text without its repeated spans; texts whose key ``others`` may hold are left out."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if others:
                batch = batch.filter(pa.array(~_passes(others.value, batch.column(3).to_numpy().view(np.uint64))))
            rows = []
            for text, known in zip(batch.column(1), batch.column(2)):
                data = np.frombuffer(text.as_buffer(), np.uint8) if text.is_valid and len(text.as_buffer()) else np.zeros(0, np.uint8)
                edges = np.zeros(len(data) + 1, np.int64)
                if known.is_valid:
                    spans = known.values
                    starts = spans.field("start").to_numpy()
                    np.add.at(edges, starts, 1)
                    np.add.at(edges, starts + spans.field("number").to_numpy() + span - 1, -1)
                gone = np.cumsum(edges[:-1]) > 0
                rest = data[~gone].tobytes()
                starts = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                rows.append((len(data), len(data) - len(rest), starts, hashlib.sha256(rest).hexdigest(), rest))
            columns = [pa.array([r[k] for r in rows], kind) for k, kind in enumerate((pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return cut


def _split_copies(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The documents without exact copies of earlier ones, and those copies."""
    named = docs.where("doc_id is not null and text is not null").select("doc_id", "version", F.md5("text").alias("same"))
    firsts = named.groupBy("same").agg(F.min("doc_id").alias("first_id"))
    copies = saved(named.join(firsts, "same").where("doc_id > first_id").select("doc_id", "version").distinct())
    known = prove_small(copies, BROADCAST_COPIES)
    rest = docs.join(known, ["doc_id", "version"], "left_anti").select("doc_id", "text", "version")
    return rest if known is not copies else saved(rest), docs.join(known, ["doc_id", "version"], "left_semi")


def without_repeats(docs: DataFrame, span: int = 50, trigger_suffixes: int = TRIGGER_SUFFIXES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept`` for every row of ``docs``.

    Removes each UTF-8 byte covered by a string of ``span`` bytes that also starts in a
    document with a smaller id; ``kept`` holds the other bytes, which may cut a character in
    two. NULL texts count as empty. Rows that repeat an id do not affect each other, and rows
    with a NULL id neither lose text nor take it from others. Other columns are ignored.
    """
    if span < GRAM + 8:
        raise ValueError(f"spans need at least {GRAM + 8} bytes")
    context = docs.sparkSession.sparkContext
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), F.hash(text_col).alias("version"))
    docs, copies = _split_copies(docs)
    named = docs.where("doc_id is not null")

    counted = named.mapInArrow(_triggers(span), "trigger long").groupBy("trigger").count()
    repeated = context.broadcast(_filter(counted.where("count > 1").select("trigger")))
    places = saved(named.mapInArrow(_places(span, repeated), "doc_id long, version int, start long, number long, trigger long, phrase long"))
    known = saved(places.groupBy("phrase").agg(F.min("trigger").alias("trigger"), F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"), F.first("number").alias("suffixes")))

    shared = saved(known.groupBy("trigger").agg(F.count(F.lit(1)).alias("rivals"), F.sum("suffixes").alias("in_all")).where("rivals > 1").drop("rivals"))
    rivals = saved(_may_match(known.drop("last_id"), "trigger", context.broadcast(_filter(shared.select("trigger")))).join(shared, "trigger"))

    def strings(chosen: DataFrame) -> DataFrame:
        wanted = context.broadcast(_filter(chosen.select("phrase")))
        found = named.mapInArrow(_dictionary(span, wanted), "phrase long, string binary").groupBy("phrase").agg(F.first("string").alias("string"))
        return chosen.join(found, "phrase")

    few, many = rivals.where(F.col("in_all") <= trigger_suffixes), rivals.where(F.col("in_all") > trigger_suffixes)
    groups = (few.agg(F.sum("suffixes")).first()[0] or 0) // SORTED_SUFFIXES + 1
    partly = (
        strings(few).groupBy(F.pmod(F.xxhash64("trigger"), F.lit(groups)).alias("group"))
        .applyInArrow(_suffix_order(span), "phrase long, inner long, spans long")
    )
    if not many.isEmpty():
        partly = partly.union(_compared_by_digest(saved(strings(many).select("phrase", "first_id", "string")), span))

    parts = saved(partly.groupBy("phrase").agg(F.collect_list(F.struct("inner", "spans")).alias("parts")))
    losing = saved(known.where("last_id > first_id").select("phrase", "first_id").join(parts, "phrase", "full"))
    met = _may_match(places.drop("trigger"), "phrase", context.broadcast(_filter(losing.select("phrase")))).join(losing, "phrase").where("doc_id > first_id or parts is not null")
    whole = F.array(F.struct("start", "number"))
    part = F.transform("parts", lambda p: F.struct((F.col("start") + p["inner"]).alias("start"), p["spans"].alias("number")))
    spans = met.select("doc_id", "version", F.explode(F.when(F.col("doc_id") > F.col("first_id"), whole).otherwise(part)).alias("span"))
    spans = saved(spans.groupBy("doc_id", "version").agg(F.collect_set("span").alias("spans")))

    # Only texts that may lose something travel; no task runs two Python steps, each of which would hold a worker.
    key = F.xxhash64("doc_id", "version").alias("key")
    bits = context.broadcast(_filter(spans.select(key)))
    none = F.lit(None).cast(spans.schema["spans"].dataType).alias("spans")
    everything = F.when(F.octet_length("text") >= span, F.array(F.struct(F.lit(0).cast("long").alias("start"), (F.octet_length("text") - span + 1).cast("long").alias("number"))))
    changed = _may_match(docs.select("doc_id", "text", "version", key), "key", bits).join(spans, ["doc_id", "version"], "left")
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    same = docs.select("doc_id", "text", none, key).mapInArrow(_cut(span, bits), schema)
    return same.union(changed.select("doc_id", "text", "spans").mapInArrow(_cut(span), schema)).union(copies.select("doc_id", "text", everything).mapInArrow(_cut(span), schema))
