"""Held-out accuracy of the toxicity model, and the sentences it points to. The insults are made up."""

import numpy as np

from mortwx.llm.toxicity import SAMPLE_TEXT, fit, toxicity, train


def made_up(prose, count, seed):
    texts, labels = [], []
    for k in range(count):
        lines = [prose(seed + 9 * k + i, 12) + "." for i in range(6)]
        if k % 5 == 0:
            lines[k % 6] = prose(k, 5) + f" you {['blorf', 'zugnik', 'Quempt,'][k % 3]} " + prose(k + 1, 4) + "!"
        texts.append("\n".join(lines))
        labels.append(int(k % 5 == 0))
    return texts, np.array(labels)


def test_held_out_documents(spark, prose):
    model = fit(*made_up(prose, 400, 1))
    texts, labels = made_up(prose, 200, 100_000)
    docs = spark.createDataFrame([(k, t, 0.5) for k, t in enumerate([*texts, None, "", " ! "])], "doc_id long, text string, score double")
    rows = sorted(toxicity(docs, model).collect())
    assert all((r.score >= 0.5) == bool(y) for r, y in zip(rows, labels))
    assert all(any(w in r.worst_sentence for w in ("blorf", "zugnik", "Quempt")) for r, y in zip(rows, labels) if y)
    assert [(r.score, r.worst_sentence) for r in rows[200:]] == [(0.0, None)] * 3


def test_labels_of_one_kind_or_none(spark, prose):
    docs = spark.createDataFrame([(1, prose(1, 9))], "doc_id long, text string")
    for labels, score in (([], 0), ([0, 0], 0), ([1, 1], 1)):
        assert abs(toxicity(docs, fit([prose(k, 5) for k in range(len(labels))], np.array(labels))).first().score - score) < 1e-6
    assert toxicity(docs.limit(0), fit([], np.zeros(0))).collect() == []


def test_length_alone_is_not_toxic(spark, prose):
    texts, labels = made_up(prose, 400, 1)
    labels[1::100] = 1  # some labels have no insult to go with
    model = fit(texts, labels)
    line = prose(5, 12) + ".\n"
    insult = f"you blorf {prose(6, 5)}!\n"
    texts = [line, line * 5_000, line * 2_500 + insult + line * 2_500]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    short, long, toxic = (r.score for r in sorted(toxicity(docs, model).collect()))
    assert short == long < 0.1 and toxic > 0.5


def test_an_over_long_text_does_not_empty_the_sample(spark, prose):
    texts, labels = made_up(prose, 300, 1)
    rows = [(k, t, int(y)) for k, (t, y) in enumerate(zip(texts, labels))]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    docs, marks = table.select("doc_id", "text"), table.select("doc_id", "toxic")
    huge = spark.createDataFrame([(k, "word " * SAMPLE_TEXT) for k in range(300, 320)], "doc_id long, text string")
    more = marks.union(huge.selectExpr("doc_id", "0"))
    assert (train(docs.union(huge), more).terms == train(docs, marks).terms).all() and len(train(docs, marks).terms)
