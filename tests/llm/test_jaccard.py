"""The similarity join against a brute-force comparison of all pairs."""

import random
import re

import numpy as np
import pytest

from mortwx.llm.jaccard import link, similar_groups


def expected(rows, size, percent):
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}
        sets.append(runs or ({tuple(words)} if words else set()))
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min((r[0] for r, x in zip(rows, group) if x == g and r[0] is not None), default=None) for g in group}
    return sorted(((r[0], len(s), least[g]) for r, s, g in zip(rows, sets, group)), key=str)


def corpus(prose):
    rng = random.Random(5)
    rows = [(1000, None), (1001, ""), (1002, " \t\n"), (1003, "One"), (1004, "one"), (1005, "two  three"), (1006, "TWO three")]
    shared = prose(99, 60)
    for k in range(40):
        rows.append((k, prose(k, rng.randrange(3, 200))))
    for k in range(40, 90):  # edited copies of a few texts, some of them far from each other
        words = prose(k % 4, 150).split(" ")
        for _ in range(rng.randrange(0, 9)):
            words[rng.randrange(len(words))] = f"x{rng.random()}"
        rows.append((k, " ".join(words)))
    rows += [(k, prose(k, 90) + " " + shared + "\n" + prose(k + 1, 80)) for k in range(90, 110)]
    rows += [(7, rows[14][1]), (7, rows[14][1]), (None, rows[14][1]), (None, "alone here")]
    return rows


@pytest.mark.parametrize("size, percent, region_shingles", [(4, 85, 1 << 22), (5, 80, 1 << 22), (5, 80, 1000)])
def test_matches_all_pairs(spark, prose, size, percent, region_shingles):
    rows = corpus(prose)
    docs = spark.createDataFrame([(r[0], r[1], "x", 3) for r in rows], "doc_id long, text string, key string, region int").repartition(3)
    found = similar_groups(docs, size, percent, region_shingles)
    assert found.columns == ["doc_id", "n_shingles", "component_id"]
    assert sorted((tuple(r) for r in found.collect()), key=str) == expected(rows, size, percent)


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert similar_groups(empty).collect() == []


def test_links_between_sets_of_very_different_size(spark):
    words = [f"w{k}" for k in range(1034)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:515])), (3, " ".join(words[:300]))]
    found = similar_groups(spark.createDataFrame(rows, "doc_id long, text string"), shingle_words=5, percent=40)
    assert sorted(map(tuple, found.collect())) == expected(rows, 5, 40) == [(1, 1030, 1), (2, 511, 1), (3, 296, 1)]


def test_components_of_one_region():
    rng = random.Random(8)
    for _ in range(100):
        cores = [set(rng.sample(range(60), rng.randrange(1, 30))) for _ in range(5)]
        sets = [(rng.choice(cores) ^ set(rng.sample(range(80), rng.randrange(5)))) or {1} for _ in range(rng.randrange(1, 60))]
        for percent in (50, 80, 100):
            group = list(range(len(sets)))
            for i, a in enumerate(sets):
                for j in range(i):
                    if 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                        group = [group[j] if g == group[i] else g for g in group]
            found = link([np.array(sorted(s), np.uint64) for s in sets], percent).tolist()
            assert len(set(zip(found, group))) == len(set(found)) == len(set(group))
            assert all(found[label] == label for label in found)
