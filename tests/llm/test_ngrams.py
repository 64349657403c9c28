"""The model's probabilities against dictionaries of counts, and what they must sum to."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from mortwx.llm import ngrams, words

SPACE = " \t\n\v\f\r"


def tokens(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in SPACE:
        lower = lower.replace(c, " ")
    return [w for w in lower.split(" ") if w]


class Plain:
    """Interpolated modified Kneser-Ney smoothing of word pairs, word by word."""

    def __init__(self, texts):
        self.pairs, self.single = Counter(), Counter()
        for text in texts:
            sequence = [0, *tokens(text), 1]
            self.pairs.update(zip(sequence, sequence[1:]))
            self.single.update(sequence[1:])
        self.behind = Counter(w for _, w in self.pairs)
        self.followers = defaultdict(list)
        for (v, _), n in self.pairs.items():
            self.followers[v].append(n)
        self.d2, self.d1 = self.discounts(self.pairs), self.discounts(self.behind)

    def discounts(self, counts):
        n = [list(counts.values()).count(k) for k in range(5)]
        y = n[1] / (n[1] + 2 * n[2])
        found = [k - (k + 1) * y * n[k + 1] / n[k] if n[k] and n[k + 1] else -1 for k in (1, 2, 3)]
        return [0, *[d if 0 <= d <= k else k / 2 for k, d in enumerate(found, 1)]]  # half where the counts cannot tell

    def chance(self, v, w):
        left = sum(self.d1[min(n, 3)] for n in self.behind.values())
        a = self.behind[w]
        alone = (a - self.d1[min(a, 3)] + left / (len(self.single) + 1)) / len(self.pairs)
        if v not in self.followers:
            return alone
        c = self.pairs[v, w]
        left = sum(self.d2[min(n, 3)] for n in self.followers[v])
        return (c - self.d2[min(c, 3)] + left * alone) / sum(self.followers[v])


def made_up_texts(count, seed=3):
    rng = random.Random(seed)
    vocabulary = [f"W{k}" if k % 3 else f"w{k}é" for k in range(120)]
    return [rng.choice(SPACE).join(vocabulary[min(int(rng.expovariate(0.06)), 119)] for _ in range(rng.randrange(30))) for _ in range(count)]


@pytest.mark.parametrize("shard_bytes", [1 << 24, 700])
def test_scores_equal_those_of_plain_counts(spark, monkeypatch, shard_bytes):
    for name, size in (("SHARD_BYTES", shard_bytes), ("PAIRS", 500), ("TOKENS", 300)):
        monkeypatch.setattr(ngrams, name, size)
    monkeypatch.setattr(words.slices, "__defaults__", (256,))
    training = made_up_texts(400) + [None, "", "w0é " * 300]
    model = ngrams.train(spark.createDataFrame([(t, 1) for t in training], "text string, shard int").repartition(3))
    texts = dict(enumerate([*made_up_texts(40, 4), None, " \n", "unseen words only", "W1 unseen w3é", "W1 w3é", training[0], "W1 " * 2000]))
    scored = ngrams.log_likelihoods(spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, score string").repartition(2), model)
    plain, found = Plain(training), {r["doc_id"]: r for r in scored.collect()}
    total = sum(plain.single.values())
    assert set(found) == set(texts)
    for i, text in texts.items():
        sequence = [0, *tokens(text), 1]
        score = sum(math.log10(plain.chance(v, w)) for v, w in zip(sequence, sequence[1:]))
        base = sum(math.log10((plain.single[w] + 0.5) / (total + 0.5 * (len(plain.single) + 1))) for w in sequence[1:])
        row = found[i]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(sequence) - 1, sum(plain.single[w] > 0 for w in sequence[1:]), total)
        assert row["base_score"] == pytest.approx(base) and row["score"] == pytest.approx(score)
    # behind any token, all known tokens and an unseen one share the probability of one
    for v in ("w0é", "w5", 0, "unseen"):
        assert sum(plain.chance(v, w) for w in [*plain.single, "unseen"]) == pytest.approx(1)


def test_context_helps_on_held_out_texts(spark):
    rng = random.Random(8)
    texts = [" ".join(f"n{(k + start) % 50}" for k in range(40)) for start in (rng.randrange(50) for _ in range(60))]
    model = ngrams.train(spark.createDataFrame([(t,) for t in texts[:50]], "text string"))
    row = ngrams.log_likelihoods(spark.createDataFrame([(1, t) for t in texts[50:]], "doc_id long, text string"), model)
    assert all(r["score"] > r["base_score"] / 5 and r["perplexity"] < 3 for r in row.collect())


def test_no_training_texts(spark):
    model = ngrams.train(spark.createDataFrame([], "text string"))
    row = ngrams.log_likelihoods(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), model).first()
    assert (row["n_tokens"], row["n_known"], row["train_tokens"], row["base_score"], row["score"]) == (3, 0, 0, 0.0, 0.0)


def test_six_bytes_hold_an_id():
    ids = np.array([1, 2, (1 << 48) - 1], np.uint64)
    assert (ngrams.from_six_bytes([ngrams.six_bytes(ids[:1]), ngrams.six_bytes(ids[1:])]) == ids).all()
