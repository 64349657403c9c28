"""Toxicity of documents and their sentences, learned from labels of whole documents.

Multiple-instance learning: a document is toxic if at least one of its sentences is. Each
sentence gets a probability from its words, and a noisy-or joins them, so the labels of
documents train the model of sentences, which then points to the offending ones. The chance
that holds without any telling word counts once per document, so length alone raises no score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mortwx.llm import words

# The labelled sample that the model is fitted on, in documents and in characters.
SAMPLE_DOCS = 6_000
SAMPLE_CHARS = 24_000_000
# Longer texts are left out of the sample, so that none of them takes the place of all others.
SAMPLE_TEXT = 40_000
# A word counts if its share of toxic documents is so many standard errors off the average.
LEAST_DEVIATION = 5.0
LEAST_DOCS = 3

_ENDS = np.zeros(256, bool)
_ENDS[list(b".!?\n")] = True


@dataclass
class ToxicityModel:
    """Weights of word hashes in a sentence's log-odds; ``base`` is those of a text without such words."""

    terms: np.ndarray
    weights: np.ndarray
    base: float

    def log_odds(self, hashes: np.ndarray, sentences: np.ndarray, count: int) -> np.ndarray:
        if not len(self.terms):
            return np.full(count, self.base)
        at = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        return self.base + np.bincount(sentences, np.where(self.terms[at] == hashes, self.weights[at], 0.0), count)


def sentences(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Word hashes, each word's sentence, and per sentence its text and its first and last byte."""
    starts, ends, firsts = words.word_bounds(data, offsets, words.MARKS)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(firsts))
    passed = np.concatenate([[0], np.cumsum(_ENDS[data])])[starts]
    new = np.ones(len(starts), bool)
    new[1:] = (text[1:] != text[:-1]) | (passed[1:] != passed[:-1])
    head = np.flatnonzero(new)
    tail = np.append(head[1:], len(starts)) - 1
    return words.word_hashes(data, starts, ends), np.cumsum(new) - 1, text[head], starts[head], ends[tail] if len(head) else head


def _either(log_odds: np.ndarray, text: np.ndarray, count: int, base: float) -> np.ndarray:
    """Noisy-or: the probability that one sentence of a text is toxic at least.

    Each sentence adds what its words raise above ``base``, which itself counts once per text.
    """
    least = np.logaddexp(0, base)
    raised = np.maximum(np.logaddexp(0, log_odds) - least, 0)
    return -np.expm1(-np.bincount(text, raised, count) - least * (np.bincount(text, minlength=count) > 0))


def fit(texts: list[str | None], labels: np.ndarray, steps: int = 300, rate: float = 0.5, decay: float = 1e-3) -> ToxicityModel:
    """A model of ``labels`` (0 or 1 per text) by gradient descent on the documents' likelihood."""
    labels = labels.astype(float)
    share = labels.mean() if len(labels) else 0.0
    if not 0 < share < 1:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), -20.0 if share < 1 else 20.0)
    column = pa.array(texts, pa.string())
    seen, toxic = [], []
    for first, end, data, offsets in words.slices(column):
        hashes, which, owner, _, _ = sentences(data, offsets)
        bounds = np.searchsorted(owner[which], np.arange(end - first + 1))
        terms, bounds = words.distinct_sorted(hashes, bounds)
        seen.append(terms)
        toxic.append(np.repeat(labels[first:end] > 0, np.diff(bounds)))
    terms, at, docs = np.unique(np.concatenate(seen), return_inverse=True, return_counts=True)
    above = np.bincount(at, np.concatenate(toxic), len(terms)) - docs * share
    del seen, toxic, at
    kept = (docs >= LEAST_DOCS) & (np.abs(above) >= LEAST_DEVIATION * np.sqrt(docs * share * (1 - share)))
    model = ToxicityModel(terms[kept], np.zeros(kept.sum()), float(np.log(share / (1 - share))))
    if not kept.any():
        return model
    owners, terms_used, places, done = [], [], [], 0
    for first, _, data, offsets in words.slices(column):
        hashes, which, owner, _, _ = sentences(data, offsets)
        at = np.minimum(np.searchsorted(model.terms, hashes), len(model.terms) - 1)
        use = model.terms[at] == hashes
        terms_used.append(at[use])
        places.append(which[use] + done)
        owners.append(owner + first)
        done += len(owner)
    term, where, owner = (np.concatenate(x) for x in (terms_used, places, owners))
    worded = np.unique(owner)
    slopes, base_slope = np.full(kept.sum(), 1e-8), 1e-8
    for _ in range(steps):
        odds = model.base + np.bincount(where, model.weights[term], done)
        chance, least = 1 / (1 + np.exp(-odds)), 1 / (1 + np.exp(-model.base))
        whole = np.clip(_either(odds, owner, len(labels), model.base), 1e-12, 1)
        steep = np.where(labels > 0, -(1 - whole) / whole, 1.0)
        pull = np.where(odds >= model.base, steep[owner], 0.0)
        change = np.bincount(term, (pull * chance)[where], kept.sum()) + decay * model.weights
        base_change = float(least * steep[worded].sum() + (pull * (chance - least)).sum())
        slopes += change**2
        base_slope += base_change**2
        model.weights -= rate * change / np.sqrt(slopes)
        model.base -= rate * base_change / base_slope**0.5
    return model


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Fits a model on a sample of labelled documents: at most ``SAMPLE_DOCS`` rows and ``SAMPLE_CHARS`` characters.

    The sample is drawn from the labels, by the least hashes of their ids, before any text is
    read. Rows without a label or text and texts over ``SAMPLE_TEXT`` characters are left out, and
    each text counts once.
    """
    labels = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
    labels = labels.select(F.xxhash64(id_col).alias("order"), F.col(id_col), F.col(label_col).cast("int").alias("label"))
    labels = labels.orderBy("order", "label").limit(SAMPLE_DOCS)
    rows = docs.where(F.length(text_col) <= SAMPLE_TEXT).select(id_col, F.col(text_col).alias("text")).join(F.broadcast(labels), id_col)
    rows = rows.select("order", "text", "label").orderBy("order", "label").limit(SAMPLE_DOCS)
    size = F.sum(F.length("text")).over(Window.orderBy("order", "label").rowsBetween(Window.unboundedPreceding, 0))
    sample = {r.text: r.label for r in rows.withColumn("size", size).where(F.col("size") <= SAMPLE_CHARS).select("text", "label").collect()}
    return fit(list(sample), np.array(list(sample.values())))


def toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, score, worst_score, worst_sentence`` for every row of ``docs``.

    ``score`` is the probability that the document is toxic; ``worst_sentence`` is the sentence
    most likely to make it so (NULL for texts without a word). Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, worst, texts = [], [], []
            for _, _, data, offsets in words.slices(batch.column(1)):
                count = len(offsets) - 1
                hashes, which, owner, start, end = sentences(data, offsets)
                odds = shared.value.log_odds(hashes, which, len(owner))
                scores.append(_either(odds, owner, count, shared.value.base))
                last = np.lexsort((odds, owner))
                best = np.full(count, -1)
                best[owner[last]] = last
                worst += [None if k < 0 else float(1 / (1 + np.exp(-odds[k]))) for k in best]
                texts += [None if k < 0 else data[start[k] : end[k]].tobytes().decode("utf-8") for k in best]
            columns = [batch.column(0), pa.array(np.concatenate([np.zeros(0), *scores])), pa.array(worst, pa.float64()), pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "score", "worst_score", "worst_sentence"])

    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return docs.mapInArrow(scored, "doc_id long, score double, worst_score double, worst_sentence string")


def without_toxic(docs: DataFrame, model: ToxicityModel, most: float = 0.5, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that score below ``most``, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    place = docs.columns.index(text_col)

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [np.zeros(0)]
            for _, _, data, offsets in words.slices(batch.column(place)):
                hashes, which, owner, _, _ = sentences(data, offsets)
                scores.append(_either(shared.value.log_odds(hashes, which, len(owner)), owner, len(offsets) - 1, shared.value.base))
            yield batch.filter(pa.array(np.concatenate(scores) < most))

    return docs.mapInArrow(kept, docs.schema)
