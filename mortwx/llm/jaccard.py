"""Exact Jaccard similarity join of documents by their word shingles.

The Jaccard distance is a metric, so pivots can part the documents: each pivot owns a
region, documents near a border are repeated in every region that may hold a partner, and
each region is joined by itself. Unrelated documents lie at distance 1 from every pivot,
which parts nothing; the first level therefore picks the pivots by shared rare shingles:

1. Shingle frequencies are counted in a table of fixed size. It orders all shingles, rare
   ones first.
2. Two sets that are similar enough must share one of the first few shingles of each in
   that order (any fixed order will do). All documents with such a shingle fall into the
   region of its pivot, the least document among them.
3. Documents leave a region where their sizes or short parity sketches rule out every
   partner, so the texts of few documents travel.
4. Regions too large for one task are joined against several pivots first: documents
   linked to the pivots of one group are one component already, so only the others meet
   the rest of the region, in blocks of bounded size.
5. Inside a region, pivots are compared with the members that the triangle inequality
   leaves, and members of one component are never compared again.

Equal shingle sets are joined once. Shingles are held as 64-bit hashes and sets as 128-bit
hashes.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mortwx.llm import words
from mortwx.llm.graph import components
from mortwx.llm.storage import saved
from mortwx.operators.joins import join_small

# Counters in the shingle frequency table (one byte each where it is broadcast).
CELL_BITS = 22
# Shingles that one task holds for a region before the region is cut into blocks.
REGION_SHINGLES = 1 << 20
# Pivots that a large region is joined against before it is cut.
PIVOTS = 16
# Members of a region whose sketches are compared with each other; larger regions keep all members.
REGION_SKETCHES = 1 << 13
SIGNED = "doc_id long, n_shingles long, set_id binary, rare array<long>, sketch binary"


def shingle_sets(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, sorted distinct shingle hashes, bounds per text) of each slice of ``texts``."""
    for first, _, data, offsets in words.slices(texts):
        starts, ends, firsts = words.word_bounds(data, offsets)
        runs, bounds = words.shingle_hashes(words.word_hashes(data, starts, ends), firsts, size)
        yield first, *words.distinct_sorted(runs, bounds)


def set_key(values: np.ndarray) -> bytes:
    """A 128-bit hash of a set."""
    return b"".join(int(words.mix(values ^ np.uint64(seed)).sum(dtype=np.uint64)).to_bytes(8, "big") for seed in (1, 2))


def parity_sketch(values: np.ndarray) -> bytes:
    """One bit per hash bucket: whether it holds an odd number of shingles.

    Two sketches differ in no more bits than their sets have shingles apart. The number of
    buckets is a power of two of about half the set's size, 256 at least.
    """
    buckets = 1 << max(8, (len(values) // 2).bit_length())
    return np.packbits(np.bincount((values & np.uint64(buckets - 1)).astype(np.int64), minlength=buckets) & 1, bitorder="little").tobytes()


def _cells(values: np.ndarray) -> np.ndarray:
    return (values >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def shingle_ranks(docs: DataFrame, size: int) -> bytes:
    """A byte for each cell of the frequency table: the rank of its count among 255 steps.

    The table has a fixed size, so what reaches the driver does not grow with the corpus.
    """
    parts = 16

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << CELL_BITS, np.uint32)
        for batch in batches:
            for _, values, _ in shingle_sets(batch.column(0), size):
                counts += np.bincount(_cells(values), minlength=len(counts)).astype(np.uint32)
        blobs = [zlib.compress(x.tobytes(), 1) for x in np.split(counts, parts)]
        yield pa.RecordBatch.from_arrays([pa.array(range(parts), pa.int32()), pa.array(blobs, pa.binary())], ["part", "counts"])

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, blob in zip(batch.column(0).to_pylist(), batch.column(1)):
                counts = np.frombuffer(zlib.decompress(blob.as_buffer()), np.uint32)
                sums[part] = sums.get(part, np.uint64(0)) + counts.astype(np.uint64)
        blobs = [zlib.compress(x.tobytes(), 1) for x in sums.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array(blobs, pa.binary())], ["part", "counts"])

    counted = docs.select("text").mapInArrow(count, "part int, counts binary").repartition(parts, "part")
    table = np.zeros((parts, (1 << CELL_BITS) // parts), np.uint64)
    for part, blob in counted.mapInArrow(total, "part int, counts binary").collect():
        table[part] = np.frombuffer(zlib.decompress(bytes(blob)), np.uint64)
    steps = np.unique(np.quantile(table, np.linspace(0, 1, 200) ** 0.5))
    return np.searchsorted(steps, table.ravel()).astype(np.uint8).tobytes()


def _signatures(ranks, size: int, percent: int) -> Callable:
    """doc_id, set size, set key, and the rarest shingles of which a partner must share one."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank = np.frombuffer(ranks.value, np.uint8)
        for batch in batches:
            sizes, keys, rare, sketches = [], [], [], []
            for _, values, bounds in shingle_sets(batch.column(1), size):
                for a, b in zip(bounds, bounds[1:]):
                    own = values[a:b]
                    keep = len(own) - -(-percent * len(own) // 100) + 1
                    order = np.lexsort((own, rank[_cells(own)]))[:keep]
                    sizes.append(len(own))
                    keys.append(set_key(own) if len(own) else None)
                    rare.append(own[order].view(np.int64))
                    sketches.append(parity_sketch(own) if len(own) else None)
            offsets = np.concatenate([[0], np.cumsum([len(x) for x in rare])]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int64), *rare])))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), lists, pa.array(sketches, pa.binary())],
                ["doc_id", "n_shingles", "set_id", "rare", "sketch"],
            )

    return signed


def _with_partner(percent: int) -> Callable:
    """The members of a region whose sketch and size allow a link to another member."""
    doublings = (-(-100 // percent) - 1).bit_length()  # between the sketch widths of linked sets, at most

    def kept(region: pa.Table) -> pa.Table:
        region = region.sort_by("n_shingles")
        sizes = region["n_shingles"].to_numpy()
        sketches = [np.frombuffer(x.as_buffer(), np.uint8) for x in region["sketch"].combine_chunks()]
        possible = np.zeros(len(sizes), bool)
        ends = np.searchsorted(sizes, 100 * sizes // percent, "right")  # behind the largest partner of each
        for width in {len(x) for x in sketches}:  # wider sketches are folded to this width
            rows = np.flatnonzero([width <= len(x) <= width << doublings for x in sketches])
            exact = np.array([len(sketches[r]) == width for r in rows])
            bits = np.stack([np.bitwise_xor.reduce(sketches[r].reshape(-1, width)) for r in rows])
            for k, row in enumerate(rows):
                last = np.searchsorted(rows, ends[row])
                if last > k + 1:
                    apart = np.bitwise_count(bits[k + 1 : last] ^ bits[k]).sum(axis=1, dtype=np.int64)
                    near = apart * (100 + percent) <= (sizes[rows[k + 1 : last]] + sizes[row]) * (100 - percent)
                    near &= exact[k] | exact[k + 1 : last]
                    possible[rows[k + 1 : last][near]] = True
                    possible[row] |= near.any()
        return region.select(["region", "key", "n_shingles", "first_id"]).filter(pa.array(possible))

    return kept


def link(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """The component of each set, as the index of one member, under links of ``percent`` similarity.

    The first pivots are compared with all members, which tells the distances by which the
    triangle inequality excludes members later. A later pivot meets only members that hold
    one of its rarest shingles, as every partner must. Members of one component are not
    compared again, and those of the component that was largest after the first pivots need
    no turn: whatever links to them had its own.
    """
    count = len(sets)
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    local = np.unique(np.concatenate(sets), return_inverse=True)[1].astype(np.int32)
    holders = np.repeat(np.arange(count, dtype=np.int32), sizes)[np.argsort(local, kind="stable")]
    held = np.bincount(local).astype(np.int32)
    first_holder = np.cumsum(held, dtype=np.int32) - held
    labels, groups = np.arange(count), [[k] for k in range(count)]
    mark = np.zeros(len(held), bool)
    reach = 1 - percent / 100 + 1e-9
    seen: list[np.ndarray] = []
    main = None
    for pivot in range(count):
        if len(groups[labels[pivot]]) == count:
            break
        if len(seen) == PIVOTS and main is None:
            main = np.bincount(labels).argmax()
        if main is not None and labels[pivot] == labels[main]:
            continue
        own = local[starts[pivot] : starts[pivot] + sizes[pivot]]
        near = np.arange(count)
        if main is not None:
            rarest = own[np.argsort(held[own], kind="stable")[: len(own) - -(-percent * len(own) // 100) + 1]]
            near = np.unique(np.concatenate([holders[first_holder[v] : first_holder[v] + held[v]] for v in rarest]))
            near = near[labels[near] != labels[pivot]]
            for distances in seen:
                near = near[np.abs(distances[near] - distances[pivot]) <= reach]
            if not len(near):
                continue
        mark[own] = True
        if main is None:
            shared = np.add.reduceat(mark[local], starts, dtype=np.int64)
        else:
            shared = np.array([np.count_nonzero(mark[local[starts[k] : starts[k] + sizes[k]]]) for k in near])
        mark[own] = False
        union = sizes[near] + sizes[pivot] - shared
        if main is None:
            seen.append(1 - shared / union)
        for other in np.unique(labels[near[100 * shared >= percent * union]]):
            less, more = sorted((labels[pivot], other), key=lambda label: len(groups[label]))
            if less != more:
                labels[groups[less]] = more
                groups[more] += groups[less]
                groups[less] = []
    return labels


def _region_links(size: int, percent: int) -> Callable:
    """The links that hold the components of one region together, as pairs of set keys."""

    def linked(region: pa.Table) -> pa.Table:
        sets: dict[bytes, np.ndarray] = {}
        for _, values, bounds in shingle_sets(region["text"], size):
            for a, b in zip(bounds, bounds[1:]):
                sets.setdefault(set_key(values[a:b]), values[a:b].copy())
        keys = list(sets)
        labels = link(list(sets.values()), percent)
        pairs = [(keys[r], keys[k]) for k, r in enumerate(labels) if r != k]
        return pa.table({"a": pa.array([p[0] for p in pairs], pa.binary()), "b": pa.array([p[1] for p in pairs], pa.binary())})

    return linked


def _pivot_links(size: int, percent: int) -> Callable:
    """Adds to each member of a large region the pivot it links to (NULL: none).

    Pivots that are linked with each other count as one, the first of them; ``main`` says
    whether the member hangs on the largest group of pivots.
    """

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, tuple] = {}
        for batch in batches:
            out = []
            texts = batch.column("text")
            own = [v[a:b] for _, v, bounds in shingle_sets(texts, size) for a, b in zip(bounds, bounds[1:])]
            for mine, region, pivots in zip(own, batch.column("region"), batch.column("pivots")):
                if region.as_py() not in known:
                    known.clear()
                    sets = [v[a:b] for _, v, bounds in shingle_sets(pivots.values, size) for a, b in zip(bounds, bounds[1:])]
                    labels = link(sets, percent)
                    known[region.as_py()] = sets, labels, np.bincount(labels).argmax()
                sets, labels, largest = known[region.as_py()]
                hits = []
                for k, pivot in enumerate(sets):
                    shared = len(np.intersect1d(mine, pivot, assume_unique=True))
                    if 100 * shared >= percent * (len(mine) + len(pivot) - shared):
                        hits.append(k)
                main = any(labels[k] == largest for k in hits)
                out.append((set_key(mine), [set_key(sets[k]) for k in hits], main))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("region"), batch.column("key"), texts,
                    pa.array([x[0] for x in out], pa.binary()), pa.array([x[1] for x in out], pa.list_(pa.binary())), pa.array([x[2] for x in out], pa.bool_()),
                ],
                ["region", "key", "text", "a", "linked", "main"],
            )

    return linked


def _large_region_links(members: DataFrame, size: int, percent: int, most: int) -> DataFrame:
    """Links within regions of more than ``most`` shingles (``region, key, n_shingles, text, weight``)."""
    drawn = [F.min_by("text", F.xxhash64("key", F.lit(k))).alias(f"pivot_{k}") for k in range(PIVOTS)]
    pivots = members.groupBy("region").agg(*drawn).select("region", F.array_distinct(F.array(*[f"pivot_{k}" for k in range(PIVOTS)])).alias("pivots"))
    schema = "region long, key long, text string, a binary, linked array<binary>, main boolean"
    met = saved(members.join(pivots, "region").select("region", "key", "text", "pivots").mapInArrow(_pivot_links(size, percent), schema))
    direct = met.select("a", F.explode("linked").alias("b"))
    weights = members.groupBy("region").agg(F.max("weight").alias("weight"))
    others = met.where("not main").join(weights, "region")
    blocks = F.ceil(2 * F.col("weight") / most).cast("long")
    # every member outside the main group, in blocks, meets every member of the region, in blocks
    asks = others.select("region", "text", F.pmod(F.xxhash64("key"), blocks).alias("ask"), blocks.alias("blocks"))
    present = asks.groupBy("region", "ask").agg(F.max("blocks").alias("blocks"))
    asks = asks.select("region", "ask", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"), "text")
    targets = met.join(present, "region").select("region", "ask", F.pmod(F.xxhash64("key"), F.col("blocks")).alias("block"), "text")
    met_again = asks.unionByName(targets).groupBy("region", "ask", "block").applyInArrow(_region_links(size, percent), "a binary, b binary")
    return direct.union(met_again)


def similar_groups(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, region_shingles: int = REGION_SHINGLES,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    Two documents are linked when at least ``percent`` per cent of their joint distinct
    shingles are shared; ``component_id`` is the least id that links lead to, the row's own
    included. Texts without a word (NULL, empty, blank) have no shingle and stay alone. Rows
    that repeat an id are separate documents; rows with a NULL id take part and are skipped
    where the least id is sought. Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    ranks = spark.sparkContext.broadcast(shingle_ranks(docs, shingle_words))
    signed = saved(docs.mapInArrow(_signatures(ranks, shingle_words, percent), SIGNED))

    sets = signed.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("first_id"))
    rare = signed.where("set_id is not null").select(F.xxhash64("set_id").alias("key"), "n_shingles", F.explode("rare").alias("shingle"))
    heads = rare.groupBy("shingle").agg(F.min("key").alias("region"), F.max("key").alias("last")).where("region != last")
    near = rare.join(heads.select("shingle", "region"), "shingle").select("region", "key", "n_shingles").distinct()

    # sizes in bands, of which a link crosses one border at most: who finds nobody in reach leaves the region
    band = F.floor(F.log(F.col("n_shingles").cast("double")) / (math.log(100 / percent) + 1e-9))
    reach = near.withColumn("band", F.explode(F.array(band, band + 1)))
    partners = reach.groupBy("region", "band").agg(F.min("key").alias("x"), F.max("key").alias("y")).where("x != y").select("region", "band")
    near = reach.join(partners, ["region", "band"]).select("region", "key").distinct()
    sketches = signed.where("set_id is not null").groupBy(F.xxhash64("set_id").alias("key")).agg(F.min("n_shingles").alias("n_shingles"), F.min("sketch").alias("sketch"), F.min("doc_id").alias("first_id"))
    near = saved(near.join(near.groupBy("region").count(), "region").join(sketches, "key"))
    small = near.where(F.col("count") <= REGION_SKETCHES).select("region", "key", "n_shingles", "sketch", "first_id")
    kept = small.groupBy("region").applyInArrow(_with_partner(percent), "region long, key long, n_shingles long, first_id long")
    near = kept.union(near.where(F.col("count") > REGION_SKETCHES).select("region", "key", "n_shingles", "first_id"))
    near = saved(near)
    weights = near.groupBy("region").agg(F.sum("n_shingles").alias("weight"))
    near = near.join(weights, "region")

    # of all copies of a set, the text with the least id travels
    texts = docs.mapInArrow(_once(shingle_words), "doc_id long, key_set binary, text string").withColumn("key", F.xxhash64("key_set"))
    members = join_small(texts, near, "key").where(F.col("doc_id").eqNullSafe(F.col("first_id"))).select("region", "key", "n_shingles", "weight", "text")
    links = (
        members.where(F.col("weight") <= region_shingles).select("region", "text")
        .groupBy("region").applyInArrow(_region_links(shingle_words, percent), "a binary, b binary")
    )
    if not near.where(F.col("weight") > region_shingles).isEmpty():
        links = links.union(_large_region_links(saved(members.where(F.col("weight") > region_shingles)), shingle_words, percent, region_shingles))

    reached = components(links).withColumnRenamed("node", "set_id").join(sets, "set_id")
    least = reached.groupBy("root").agg(F.min("first_id").alias("component_id"))
    moved = reached.join(least, "root").select("set_id", "component_id")
    sets = sets.join(moved, "set_id", "left").select("set_id", F.coalesce("component_id", "first_id").alias("component_id"))
    return signed.join(sets, "set_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _once(size: int) -> Callable:
    """Id, set key and text of each document that has the least id of its set so far in the task."""

    def once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passed: dict[bytes, float] = {}
        for batch in batches:
            rows, keys = [], []
            ids = [math.inf if i is None else i for i in batch.column(0).to_pylist()]
            for first, values, bounds in shingle_sets(batch.column(1), size):
                for k, (a, b) in enumerate(zip(bounds, bounds[1:]), first):
                    if b > a and ((key := set_key(values[a:b])) not in passed or ids[k] < passed[key]):
                        passed[key] = ids[k]
                        rows.append(k)
                        keys.append(key)
            taken = batch.take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([taken.column(0), pa.array(keys, pa.binary()), taken.column(1)], ["doc_id", "key_set", "text"])

    return once
