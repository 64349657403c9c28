"""Contaminated documents against scoring every passage with every item."""

import random

import numpy as np

from mortwx.llm import contamination as c


def test_search_misses_no_item_above_the_threshold(prose):
    rng = random.Random(4)
    items = [prose(k, rng.randrange(3, 150)) for k in range(40)]
    index = c.index_items(items, [""] * 40)
    texts = [" ".join([prose(500 + k, 50), " ".join(items[k % 40].split(" ")[rng.randrange(3) :]), prose(600 + k, 90)]) for k in range(60)] + ["", "one"]
    hashes = c._hashes(texts)
    firsts = np.concatenate([[0], np.cumsum([len(h) for h in hashes])])
    found = {(t, i, round(s, 9), w) for t, i, s, w in c.search(index, np.concatenate(hashes), firsts, 0.4)}
    expected = set()
    for t, own in enumerate(hashes):
        for half in range(-(-len(own) // 32) + 1):
            passage = set(own[max(0, half - 1) * 32 : (half + 1) * 32].tolist())
            scores = np.zeros(len(index.items))
            for k, term in enumerate(index.terms):
                if term in passage:
                    a, b = index.firsts[k : k + 2]
                    scores[index.entries[a:b]] += index.shares[a:b]
            expected |= {(t, int(index.items[e]), round(float(s), 9), max(0, half - 1) * 32) for e, s in enumerate(scores) if s >= 0.4}
    assert found == expected and len(found) > 50


def test_documents_with_items(spark, prose):
    question, answer = prose(1, 30) + ".", prose(2, 6) + "."
    long = prose(3, 400)
    questions = [(7, question, answer), (8, long, ""), (9, "", ""), (10, None, "word")]
    texts = [
        None, "", prose(5, 500), f"{prose(6, 100)} {question} {answer} {prose(7, 3)}", question, answer, f"{question.upper()}\n{answer}", long, f"{prose(8, 700)} {long}",
        " ".join(sorted(f"{question} {answer}".split(" "))), "word",
    ]
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, item_id int")
    assert {(r.doc_id, r.item_id) for r in c.contaminated(docs, questions).collect()} == {(3, 7), (6, 7), (7, 8), (8, 8), (10, 10)}
    assert c.contaminated(docs, []).collect() == [] and c.contaminated(docs.limit(0), questions).collect() == []


def test_most_of_an_item_in_one_text(spark, prose):
    body, end = f"{prose(1, 20)}. {prose(2, 15)}.", prose(3, 3) + "."
    items = spark.createDataFrame([(7, f"{body} {end}"), (8, None)], "item_id long, text string")
    texts = [f"{prose(4, 90)} {body} {prose(5, 90)}", f"{prose(6, 50)} {body} {prose(7, 3)}.", f"{prose(8, 90)} {end} {prose(9, 90)}", f"{body} {end}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in c.contaminated(docs, c.benchmark_questions(items)).collect()} == {(0, 7), (1, 7), (3, 7)}


def test_items_copied_into_documents(spark, data_dir):
    docs, items = (spark.read.parquet(f"{data_dir}/sf0.01/{t}.parquet") for t in ("documents", "benchmark"))
    found = {(r.doc_id, r.item_id) for r in c.contaminated(docs, c.benchmark_questions(items)).collect()}
    copied = {(d.doc_id, i.item_id) for i in items.collect() for d in docs.collect() if i.text in (d.text or "")}
    assert copied <= found and len(found) <= len(copied) + 3
