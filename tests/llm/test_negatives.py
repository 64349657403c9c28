"""Hard negatives equal those of a comparison of all rows."""

import math
import random

import numpy as np
import pytest

from mortwx.llm import negatives
from plans import plan_text

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def plain(rows, every, most=5):
    kept = [(i, label, [math.floor(256 * x) for x in v]) for i, v, label in rows if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for anchor, label, vector in kept:
        if anchor % every:
            continue
        scores = sorted(((-sum(x * y for x, y in zip(vector, v)), i, other) for i, other, v in kept))
        for s, positive, _ in [r for r in scores if r[2] == label and r[1] != anchor][:most]:
            near = [r for r in scores if r[2] != label and 80 * -s <= 100 * -r[0] <= 100 * -s][:most]
            out += [(anchor, positive, rank, i, -s, -n) for rank, (n, i, _) in enumerate(near, 1)]
    return sorted(out)


@pytest.mark.parametrize("seed", [1, 2])
def test_negatives_equal_those_of_all_pairs(spark, monkeypatch, seed):
    for name, size in (("SAMPLE", 200), ("LEAF_SAMPLE", 10), ("QUERIES", 7)):
        monkeypatch.setattr(negatives, name, size)
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 1) for _ in range(5)] for _ in range(7)]
    rows = []
    for i in range(700):
        k = rng.randrange(7)
        rows.append((i, [float(np.float32(x + rng.gauss(0, 0.2))) for x in centres[k]], k // 2))
    rows += [(1000 + i, rows[20][1], i % 3) for i in range(60)]  # made-up copies of one vector
    rows += [(2000, None, 1), (2010, [], 1), (2020, [0.5, 1.0], 1), (2030, [1.0, None], 1), (2040, [float("nan")], 1), (2050, rows[3][1], None), (None, rows[3][1], 1)]
    rows += [(3000, rows[5][1], 77)]  # the only one of its label
    table = spark.createDataFrame([(i, v, label, "x") for i, v, label in rows], SCHEMA).repartition(3)
    got = sorted(tuple(r) for r in negatives.hard_negatives(table, lambda i: i % 10 == 0).collect())
    assert got and got == plain(rows, 10)


def test_no_rows(spark):
    assert negatives.hard_negatives(spark.createDataFrame([], SCHEMA), lambda i: i % 10 == 0).collect() == []


def test_the_tree_rules_out_leaves_but_no_result():
    rng = np.random.default_rng(3)
    vectors = (rng.integers(-900, 900, (30, 8))[rng.integers(0, 30, 3000)] + rng.integers(-20, 20, (3000, 8))).astype(np.int64)
    tree = negatives.Tree(vectors[:1000], np.zeros(1000), np.arange(1000))
    tree.grow(np.arange(1000), [], 4)
    leaves = tree.leaves(vectors)
    for leaf in np.unique(leaves):
        tree.learn(leaf, *tree.ranges(leaf, vectors[leaves == leaf]))
    queries = vectors[::100]
    scores = queries @ vectors.T
    high = scores.max(1).astype(float)
    reached = tree.reached(queries, 0.9 * high, high)
    assert sum(map(len, reached)) < 0.5 * len(queries) * len(reached)
    for q, v in zip(*np.nonzero(scores >= 0.9 * high[:, None])):
        assert q in reached[leaves[v]]


def test_copies_of_queries_are_not_broadcast(spark):
    rng = np.random.default_rng(3)
    table = spark.createDataFrame([(i, rng.normal(size=4).tolist(), i % 3) for i in range(300)], "vec_id long, vector array<double>, label long")
    tree = negatives.fit(table, 256)
    blocks = negatives.index(table, tree, 256)
    queries = spark.createDataFrame([(0, 0, negatives.pack(tree.sample[:1]), [float("-inf")], [float("inf")])], "vec_id long, label long, vector binary, low array<double>, high array<double>")
    found = negatives.search(blocks, tree, queries, same=False, most=5)
    assert found.count() == 5
    assert "Broadcast" not in plan_text(found)
