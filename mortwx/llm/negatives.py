"""Hard negatives: for examples of the same label, the rows of other labels that score nearly as high.

Scores are inner products of whole-number vectors, and the search is exact. The index is a tree of
split points (a GNAT). Each node sends a vector to the nearest of its split points. For each point it
keeps the range of distances to the vectors below each of its siblings. A query wants scores
within a window, which is an annulus around it: a subtree whose ranges do not meet the annulus,
moved by the distance to a split point, holds no result. In the leaves all scores are computed.

The split points are fitted on a bounded sample; the ranges cover every row. The vectors of a leaf
lie in packed rows, and a query travels only to the leaves that it cannot rule out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mortwx.llm.storage import saved
from mortwx.llm.vectors import BLOCK, filled_batches, pack, products, selected_vectors, unpack, whole_numbers

# Rows that the tree is fitted on, those of them that a leaf holds at most, and split points of a node.
SAMPLE = 4096
LEAF_SAMPLE = 64
SPLITS = 8
# Queries that travel in one packed row.
QUERIES = 256
# Rounding errors of distances stay far below this share of them.
SLACK = 1e-9

BLOCKS = "leaf int, part int, ids binary, labels binary, vectors binary, low array<double>, high array<double>"
FOUND = "anchor_id long, place int, vec_id long, score long"


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * products(a, b)
    return np.sqrt(squares)


@dataclass
class Node:
    points: np.ndarray
    below: list[int]  # nodes, or leaves as -1 - leaf
    # distances of each point to the vectors below each child, and the squared lengths of these
    near: np.ndarray = field(default=None)
    far: np.ndarray = field(default=None)
    short: np.ndarray = field(default=None)
    long: np.ndarray = field(default=None)


@dataclass
class Tree:
    """Split points in nodes, the first of them the root, and a sample with its labels and ids."""

    sample: np.ndarray
    labels: np.ndarray
    ids: np.ndarray
    parts: list[int] = field(default_factory=list)  # tasks that share each leaf
    nodes: list[Node] = field(default_factory=list)
    paths: list[list[tuple[int, int]]] = field(default_factory=list)  # (node, child) down to each leaf

    def grow(self, members: np.ndarray, path: list[tuple[int, int]], tasks: int) -> int:
        """Adds the subtree for some rows of the sample and returns its number."""
        points = _spread_points(self.sample[members]) if len(members) > LEAF_SAMPLE else []
        if len(points) < 2:
            self.paths.append(path)
            self.parts.append(max(1, -(-len(members) * tasks // max(len(self.sample), 1))))
            return -len(self.paths)
        at = len(self.nodes)
        self.nodes.append(Node(points, []))
        nearest = distances(self.sample[members], points).argmin(1)
        self.nodes[at].below = [self.grow(members[nearest == k], [*path, (at, k)], tasks) for k in range(len(points))]
        return at

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector."""
        found = np.zeros(len(vectors), np.int32)
        todo = [(0 if self.nodes else -1, np.arange(len(vectors)))]
        while todo:
            at, rows = todo.pop()
            if at < 0:
                found[rows] = -1 - at
            elif len(rows):
                nearest = distances(vectors[rows], self.nodes[at].points).argmin(1)
                todo += [(below, rows[nearest == k]) for k, below in enumerate(self.nodes[at].below)]
        return found

    def ranges(self, leaf: int, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest squared length, then distance to each split point on the way to the leaf."""
        values = [(vectors**2).sum(1)[:, None], *[distances(vectors, self.nodes[at].points) for at, _ in self.paths[leaf]]]
        values = np.hstack(values)
        return values.min(0), values.max(0)

    def learn(self, leaf: int, low: np.ndarray, high: np.ndarray) -> None:
        """Widens the ranges of all subtrees that hold ``leaf``."""
        done = 1
        for at, child in self.paths[leaf]:
            node, count = self.nodes[at], len(self.nodes[at].points)
            if node.near is None:
                node.near, node.far = np.full((count, count), np.inf), np.full((count, count), -np.inf)
                node.short, node.long = np.full(count, np.inf), np.full(count, -np.inf)
            node.near[:, child] = np.minimum(node.near[:, child], low[done : done + count])
            node.far[:, child] = np.maximum(node.far[:, child], high[done : done + count])
            node.short[child], node.long[child] = min(node.short[child], low[0]), max(node.long[child], high[0])
            done += count

    def reached(self, queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> list[np.ndarray]:
        """Per leaf the queries for which it may hold a vector that scores from ``low`` to ``high``."""
        found = [np.zeros(0, np.int64)] * len(self.paths)
        lengths = (queries**2).sum(1).astype(float)
        todo = [(0 if self.nodes else -1, np.flatnonzero(low <= high))]
        while todo:
            at, rows = todo.pop()
            if at < 0:
                found[-1 - at] = rows
                continue
            node = self.nodes[at]
            if not len(rows) or node.near is None:
                continue
            away = distances(queries[rows], node.points)
            for child, below in enumerate(node.below):
                # a vector of squared length n that scores s lies at the squared distance |q|^2 + n - 2 s
                outer = np.sqrt(np.maximum(lengths[rows] + node.long[child] - 2 * low[rows], 0))[:, None]
                inner = np.sqrt(np.maximum(lengths[rows] + node.short[child] - 2 * high[rows], 0))[:, None]
                slack = SLACK * (1 + away + np.where(np.isfinite(outer), outer, 0))
                least = np.maximum(away - outer, inner - away) - slack
                meets = (least <= node.far[:, child]) & (away + outer + slack >= node.near[:, child])
                todo.append((below, rows[meets.all(1) & (node.short[child] <= node.long[child])]))
        return found


def _spread_points(vectors: np.ndarray) -> np.ndarray:
    """Up to ``SPLITS`` different vectors that lie far apart: each is the farthest from those before."""
    chosen = [0]
    away = distances(vectors, vectors[:1])[:, 0]
    while len(chosen) < SPLITS and away.max() > 0:
        chosen.append(int(away.argmax()))
        away = np.minimum(away, distances(vectors, vectors[chosen[-1:]])[:, 0])
    return vectors[chosen]


def fit(vectors: DataFrame, scale: int) -> Tree:
    """A tree without ranges from the ``SAMPLE`` rows with the least hashes of their ids."""
    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow().combine_chunks()
    matrix = whole_numbers(rows.column("vector"), scale)[0]
    tree = Tree(matrix, rows.column("label").to_numpy(), rows.column("vec_id").to_numpy())
    tree.grow(np.arange(len(matrix)), [], int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return tree


def index(vectors: DataFrame, tree: Tree, scale: int) -> DataFrame:
    """All vectors in packed rows by leaf; teaches ``tree`` the ranges of its subtrees."""
    shared = vectors.sparkSession.sparkContext.broadcast(tree)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in filled_batches(batches):
            matrix, _ = whole_numbers(table.column("vector"), scale)
            leaves, ids = shared.value.leaves(matrix), table.column("vec_id").to_numpy()
            # a leaf with many rows is shared out by id
            parts = ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)
            parts = (parts % np.array(shared.value.parts, np.uint64)[leaves]).astype(np.int32)
            columns = [pa.array(leaves), pa.array(parts), table.column("vec_id").chunk(0), table.column("label").chunk(0), pa.array([pack(v) for v in matrix], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["leaf", "part", "vec_id", "label", "vector"])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in filled_batches(batches):
            places = table.column("leaf").to_numpy().astype(np.int64) << 32 | table.column("part").to_numpy()
            for place in np.unique(places):
                rows = table.filter(pa.array(places == place)).sort_by("vec_id")
                vectors = [unpack(v, 1)[0] for v in rows.column("vector").to_pylist()]
                matrix = np.zeros((len(vectors), max(map(len, vectors))), np.int64)
                for k, v in enumerate(vectors):
                    matrix[k, : len(v)] = v
                low, high = shared.value.ranges(int(place >> 32), matrix)
                binary = [rows.column(c).to_numpy().astype(np.int64).tobytes() for c in ("vec_id", "label")]
                yield pa.RecordBatch.from_pylist(
                    [{"leaf": place >> 32, "part": place & 0xFFFFFFFF, "ids": binary[0], "labels": binary[1], "vectors": pack(matrix), "low": low.tolist(), "high": high.tolist()}],
                    pa.schema([("leaf", pa.int32()), ("part", pa.int32()), ("ids", pa.binary()), ("labels", pa.binary()), ("vectors", pa.binary()), ("low", pa.list_(pa.float64())), ("high", pa.list_(pa.float64()))]),
                )

    rows = vectors.mapInArrow(placed, "leaf int, part int, vec_id long, label long, vector binary")
    stored = saved(rows.repartition("leaf", "part").sortWithinPartitions("leaf", "part").mapInArrow(blocks, BLOCKS))
    ends = stored.select("leaf", F.posexplode(F.arrays_zip("low", "high")).alias("place", "range")).groupBy("leaf", "place")
    ranges = ends.agg(F.min("range.low").alias("low"), F.max("range.high").alias("high")).groupBy("leaf")
    for r in ranges.agg(F.sort_array(F.collect_list(F.struct("place", "low", "high"))).alias("ranges")).collect():  # a row per leaf
        tree.learn(r["leaf"], np.array([x["low"] for x in r["ranges"]]), np.array([x["high"] for x in r["ranges"]]))
    return stored


def _best(scores: np.ndarray, allowed: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the ``most`` highest allowed scores of each row, of equal ones the first."""
    hidden = np.where(allowed, scores, np.iinfo(np.int64).min)
    if np.abs(scores).max(initial=0) < 1 << 50 and scores.shape[1] <= 1 << 12:
        hidden = np.where(allowed, (scores << 12) - np.arange(scores.shape[1]), np.iinfo(np.int64).min)
        places = np.argpartition(-1 - hidden, min(most, scores.shape[1]) - 1, 1)[:, :most]
    else:
        places = np.argsort(-1 - hidden, 1, kind="stable")[:, :most]
    rows = np.repeat(np.arange(len(scores)), places.shape[1])
    places = places.ravel()
    kept = allowed[rows, places]
    return rows[kept], places[kept]


def _allowed(labels: np.ndarray, ids: np.ndarray, query_labels: np.ndarray, query_ids: np.ndarray, same: bool) -> np.ndarray:
    return ((query_labels[:, None] == labels) & (query_ids[:, None] != ids)) if same else query_labels[:, None] != labels


def search(blocks: DataFrame, tree: Tree, queries: DataFrame, same: bool, most: int) -> DataFrame:
    """The ``most`` best rows in each window of each query: ``anchor_id, place, vec_id, score, rank``.

    ``queries`` has ``vec_id, label, vector`` (packed) and the windows ``low`` and ``high``, arrays of
    scores. With ``same``, only other rows of the query's label count, else only those of other labels.
    """
    shared = queries.sparkSession.sparkContext.broadcast(tree)

    def routed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = shared.value
        for table in filled_batches(batches, QUERIES):
            ids, labels = (table.column(c).to_numpy() for c in ("vec_id", "label"))
            vectors = [unpack(v, 1)[0] for v in table.column("vector").to_pylist()]
            matrix = np.zeros((len(vectors), max(map(len, vectors))), np.int64)
            for k, v in enumerate(vectors):
                matrix[k, : len(v)] = v
            low, high = (np.array(table.column(c).to_pylist(), float) for c in ("low", "high"))
            # the sample's own results are a floor for those of all rows
            scores, allowed = products(matrix, tree.sample), _allowed(tree.labels, tree.ids, labels, ids, same)
            for place in range(low.shape[1]):
                within = allowed & (scores >= low[:, place, None]) & (scores <= high[:, place, None])
                last = np.sort(np.where(within, scores, -np.inf), 1)[:, -most] if scores.shape[1] >= most else np.full(len(ids), -np.inf)
                low[:, place] = np.maximum(low[:, place], last)
            for leaf, rows in enumerate(tree.reached(matrix, np.where(low <= high, low, np.inf).min(1), np.where(low <= high, high, -np.inf).max(1))):
                for part in range(tree.parts[leaf] if len(rows) else 0):
                    columns = [[leaf], [part], [ids[rows].tobytes()], [labels[rows].tobytes()], [pack(matrix[rows])], [low[rows].tobytes()], [high[rows].tobytes()]]
                    kinds = [pa.int32(), pa.int32(), *[pa.binary()] * 5]
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["leaf", "part", "q_ids", "q_labels", "q_vectors", "q_low", "q_high"])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, labels, q_ids, q_labels = (np.frombuffer(row[c], np.int64) for c in ("ids", "labels", "q_ids", "q_labels"))
                low, high = (np.frombuffer(row[c]).reshape(len(q_ids), -1) for c in ("q_low", "q_high"))
                scores = products(unpack(row["q_vectors"], len(q_ids)), unpack(row["vectors"], len(ids)))
                allowed = _allowed(labels, ids, q_labels, q_ids, same)
                for place in range(low.shape[1]):
                    rows, found = _best(scores, allowed & (scores >= low[:, place, None]) & (scores <= high[:, place, None]), most)
                    columns = [q_ids[rows], np.full(len(rows), place, np.int32), ids[found], scores[rows, found]]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor_id", "place", "vec_id", "score"])

    routes = queries.select("vec_id", "label", "vector", "low", "high").mapInArrow(routed, "leaf int, part int, q_ids binary, q_labels binary, q_vectors binary, q_low binary, q_high binary")
    # routes hold a copy of a query for each leaf that it goes to, far more than Spark expects, so they must not be broadcast
    found = blocks.drop("low", "high").join(routes.hint("merge"), ["leaf", "part"]).drop("leaf", "part").mapInArrow(scored, FOUND)
    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(
    table: DataFrame,
    is_anchor: Callable,
    most: int = 5,
    least_share: int = 80,
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """For each anchor and each of its ``most`` best positives, the ``most`` best negatives:
    ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Anchors are the rows whose id ``is_anchor`` accepts. Positives are other rows of the anchor's label.
    Negatives are rows of other labels that score at least ``least_share`` per cent of the positive and
    at most as much. The score of two rows is the inner product of ``floor(scale * x)``; of equal scores the
    smaller id comes first. All results are exact.

    Rows with a NULL id or label, or a vector that is NULL or has a component that is NULL or not
    finite, take no part. A shorter vector counts as filled up with zeros. Repeated rows each count as
    candidates, but an id is an anchor once. Other columns are ignored.
    """
    rows = table.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
    rows = selected_vectors(rows, vector_col, F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).cast("long").alias("label"))
    tree = fit(rows, scale)
    blocks = index(rows, tree, scale)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix, _ = whole_numbers(batch.column("vector"), scale)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), pa.array([pack(v) for v in matrix], pa.binary())], ["vec_id", "label", "vector"])

    anchors = rows.where(is_anchor(F.col("vec_id"))).mapInArrow(packed, "vec_id long, label long, vector binary")
    anchors = saved(anchors.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*"))
    everything = [F.array(F.lit(float(end))).alias(name) for name, end in (("low", "-inf"), ("high", "inf"))]
    positives = saved(search(blocks, tree, anchors.select("*", *everything), same=True, most=most))

    # a window per positive; an anchor with fewer positives gets empty ones
    best = positives.groupBy("anchor_id").agg(F.map_from_entries(F.collect_list(F.struct("rank", "score"))).alias("scores"))
    score = [F.col("scores")[k] for k in range(1, most + 1)]
    lows = F.array(*[F.coalesce(F.ceil(s * least_share / 100).cast("double"), F.lit(float("inf"))) for s in score])
    highs = F.array(*[F.coalesce(s.cast("double"), F.lit(float("-inf"))) for s in score])
    windows = best.select(F.col("anchor_id").alias("vec_id"), lows.alias("low"), highs.alias("high"))
    negatives = search(blocks, tree, anchors.join(windows, "vec_id"), same=False, most=most)
    positives = positives.select("anchor_id", (F.col("rank") - 1).alias("place"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    found = positives.join(negatives, ["anchor_id", "place"])
    return found.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
