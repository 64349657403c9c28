"""Removed bytes against a comparison of all spans of all documents."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from mortwx.llm import substrings
from mortwx.llm.substrings import without_repeats


def expected(rows, span):
    first = {}
    for doc, text in rows:
        data = (text or "").encode()
        for k in range(len(data) - span + 1):
            if doc is not None:
                first[data[k : k + span]] = min(doc, first.get(data[k : k + span], doc))
    out = []
    for doc, text in rows:
        data = (text or "").encode()
        gone = [False] * len(data)
        for k in range(len(data) - span + 1):
            if doc is not None and first[data[k : k + span]] < doc:
                gone[k : k + span] = [True] * span
        rest = bytes(b for b, g in zip(data, gone) if not g)
        runs = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out.append((doc, len(data), sum(gone), runs, hashlib.sha256(rest).hexdigest(), rest))
    return sorted(out, key=str)


def corpus(prose):
    rng = random.Random(2)
    shared = [prose(900 + k, 9 + 3 * k) for k in range(8)]
    rows = [(100, None), (101, ""), (102, "short"), (103, "ab" * 400), (104, "x" + "ab" * 300), (105, "é" * 60), (106, "aé" + "é" * 40)]
    for k in range(60):
        parts = [prose(k, rng.randrange(1, 40)) for _ in range(3)]
        for _ in range(rng.randrange(3)):
            parts.insert(rng.randrange(4), rng.choice(shared)[rng.randrange(9) :])
        rows.append((k, " ".join(parts)))
    rows += [(200, rows[20][1]), (201, rows[20][1]), (3, rows[30][1]), (3, rows[30][1]), (None, rows[30][1]), (None, rows[20][1])]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("trigger_suffixes, span", [(100_000, 50), (2, 50), (100_000, 33)])
def test_matches_all_spans(spark, prose, trigger_suffixes, span):
    rows = corpus(prose)
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, start int").repartition(3)
    found = without_repeats(docs, span, trigger_suffixes).collect()
    assert sorted(((*r[:5], bytes(r.kept)) for r in found), key=str) == expected(rows, span)


def test_no_documents(spark):
    assert without_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_filters_hold_back_least_hashes(spark):
    def least(seed):  # like triggers: the least of each 31 hashes
        return np.random.default_rng(seed).integers(0, 1 << 64, (200_000, 31), np.uint64).min(1)

    known, others = least(1), least(2)
    bits = substrings._filter(spark.createDataFrame(pa.table({"trigger": known.view(np.int64)})))
    assert substrings._passes(bits, known).all()
    assert substrings._passes(bits, others).mean() < 0.001
