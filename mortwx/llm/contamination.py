"""Finds training documents that contain benchmark items.

The items are indexed with BM25: each term has a list of items with its share of the item's
own score, kept in blocks of items with the greatest share of each block. Every passage of
every document is a query. Adding up the greatest shares bounds what any item of a block can
score, so only blocks that may pass the threshold are scored, and no item above it is missed.
Items found this way are verified: most of the question and of the answer must stand in the
document near the passage, word for word. An item that is one text is verified as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mortwx.llm import words

PASSAGE = 64
BLOCK = 8
# Items indexed at a time; a larger benchmark takes one pass over the corpus for each so many.
INDEXED_ITEMS = 20_000
K1, B = 1.2, 0.75


@dataclass
class ItemIndex:
    """BM25 shares of benchmark items, cut into entries that fit a passage."""

    terms: np.ndarray  # sorted hashes
    firsts: np.ndarray  # first posting of each term
    entries: np.ndarray  # posting: entry
    shares: np.ndarray  # posting: part of the entry's own score
    block_firsts: np.ndarray
    blocks: np.ndarray
    block_shares: np.ndarray  # greatest share in the block
    items: np.ndarray  # entry: item
    runs: list[tuple[np.ndarray, np.ndarray]]  # item: word pairs of question and answer


def _hashes(texts: list[str]) -> list[np.ndarray]:
    out = []
    for _, _, data, offsets in words.slices(pa.array(texts, pa.string())):
        starts, ends, firsts = words.word_bounds(data, offsets, words.MARKS)
        hashes = words.word_hashes(data, starts, ends)
        out += [hashes[a:b] for a, b in zip(firsts, firsts[1:])]
    return out


def _pairs(hashes: np.ndarray) -> np.ndarray:
    """Hashes of neighbouring words; of the one word if there is no more."""
    return words.mix(hashes[:-1] * np.uint64(31) + hashes[1:]) if len(hashes) > 1 else hashes


def index_items(questions: list[str], answers: list[str]) -> ItemIndex:
    """The index of items given as question and answer texts."""
    whole = _hashes([f"{q} {a}" for q, a in zip(questions, answers)])
    cut = [(k, h[s : s + PASSAGE // 2 * 2]) for k, h in enumerate(whole) for s in range(0, max(1, len(h) - PASSAGE // 4), PASSAGE)]
    cut = [(k, h) for k, h in cut if len(h)]
    mean = np.mean([len(h) for _, h in cut]) if cut else 1.0
    found = [np.unique(h, return_counts=True) for _, h in cut]
    term = np.concatenate([np.zeros(0, np.uint64), *[t for t, _ in found]])
    entry = np.repeat(np.arange(len(cut)), [len(t) for t, _ in found])
    times = np.concatenate([np.zeros(0), *[c for _, c in found]])
    terms, which, spread = np.unique(term, return_inverse=True, return_counts=True)
    sizes = np.array([len(h) for _, h in cut])[entry] if len(cut) else np.zeros(0)
    weight = np.log(1 + (len(cut) - spread + 0.5) / (spread + 0.5))[which] * times * (K1 + 1) / (times + K1 * (1 - B + B * sizes / mean))
    weight /= np.bincount(entry, weight)[entry] if len(cut) else 1
    order = np.lexsort((entry, which))
    which, entry, weight = which[order], entry[order], weight[order]
    block = entry // BLOCK
    new = np.flatnonzero(np.diff(which, prepend=-1).astype(bool) | np.diff(block, prepend=-1).astype(bool))
    at = np.arange(len(terms) + 1)
    runs = [(_pairs(q), _pairs(a)) for q, a in zip(_hashes(questions), _hashes(answers))]
    return ItemIndex(
        terms, np.searchsorted(which, at), entry, weight, np.searchsorted(which[new], at), block[new],
        np.maximum.reduceat(weight, new) if len(new) else weight, np.array([k for k, _ in cut], np.int64), runs,
    )


def _sums(passage: np.ndarray, term: np.ndarray, firsts: np.ndarray, names: np.ndarray, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(passage, name, sum of shares) over the postings of each passage's terms."""
    number = firsts[term + 1] - firsts[term]
    posting = np.arange(number.sum()) + np.repeat(firsts[term] - np.cumsum(number) + number, number)
    width = int(names.max(initial=0)) + 1
    keys, which = np.unique(np.repeat(passage, number) * width + names[posting], return_inverse=True)
    return keys // width, keys % width, np.bincount(which, shares[posting], len(keys))


def search(index: ItemIndex, hashes: np.ndarray, firsts: np.ndarray, least: float) -> Iterator[tuple[int, int, float, int]]:
    """(text, item, score, first word of the passage) of all entries that score ``least`` in a passage."""
    if not len(index.terms) or not len(hashes):
        return
    step = PASSAGE // 2
    term = np.searchsorted(index.terms, hashes)
    term[term == len(index.terms)] = 0
    at = np.flatnonzero(index.terms[term] == hashes)
    text = np.searchsorted(firsts, at, "right") - 1
    inner = (at - firsts[text]) // step
    # each word lies in two overlapping passages, told apart by text and half
    halves = -(-np.diff(firsts) // step) + 1
    base = np.cumsum(halves) - halves
    keys = np.concatenate([base[text] + inner, base[text] + inner + 1]) * len(index.terms) + np.tile(term[at], 2)
    keys = np.unique(keys)
    passage, term = keys // len(index.terms), keys % len(index.terms)
    bounded, block, most = _sums(passage, term, index.block_firsts, index.blocks, index.block_shares)
    width = int(index.blocks.max()) + 1
    open_blocks = (bounded * width + block)[most >= least - 1e-9]
    rows = np.isin(passage, np.unique(open_blocks // width))
    scored, entry, score = _sums(passage[rows], term[rows], index.firsts, index.entries, index.shares)
    hit = (score >= least) & np.isin(scored * width + entry // BLOCK, open_blocks)
    for p, e, s in zip(scored[hit], entry[hit], score[hit]):
        owner = int(np.searchsorted(base, p, "right")) - 1
        yield owner, int(index.items[e]), float(s), max(0, int(p - base[owner] - 1) * step)


def _held(part: np.ndarray, near: np.ndarray) -> float:
    """The share of a question's or answer's word pairs that a stretch of text has."""
    return float(np.isin(part, near).mean()) if len(part) else 1.0


def contaminated(
    docs: DataFrame, questions: list[tuple], least_score: float = 0.5, least_overlap: float = 0.6, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """``doc_id, item_id, score, question_overlap, answer_overlap, first_word``: each item that a document holds.

    ``questions`` lists (item id, question, answer); without an answer, the question alone
    decides and ``answer_overlap`` is 1. One row per row of ``docs`` and item, for its best
    passage. NULL and empty texts hold nothing; items without a word are
    skipped; letter case of A-Z, punctuation and other columns are ignored.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    schema = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double, first_word long"
    context = docs.sparkSession.sparkContext
    found = None
    for start in range(0, max(1, len(questions)), INDEXED_ITEMS):
        some = [q for q in questions[start : start + INDEXED_ITEMS] if q[1] or q[2]]
        shared = context.broadcast((index_items([q[1] or "" for q in some], [q[2] or "" for q in some]), [q[0] for q in some]))

        def searched(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index, names = shared.value
            for batch in batches:
                best: dict[tuple[int, int], tuple] = {}
                for first, _, data, offsets in words.slices(batch.column(1)):
                    starts, ends, firsts = words.word_bounds(data, offsets, words.MARKS)
                    hashes = words.word_hashes(data, starts, ends)
                    for text, item, score, word in search(index, hashes, firsts, least_score):
                        question, answer = index.runs[item]
                        reach = len(question) + len(answer) + PASSAGE
                        near = hashes[max(firsts[text], firsts[text] + word - reach) : min(firsts[text + 1], firsts[text] + word + PASSAGE + reach)]
                        near = np.concatenate([near, _pairs(near)])  # a part of one word is looked up as such
                        overlaps = _held(question, near), _held(answer, near)
                        if min(overlaps) >= least_overlap:
                            key = first + text, item
                            best[key] = max(best.get(key, (0.0,)), (score, *overlaps, word))
                ids = batch.column(0).take(pa.array([k[0] for k in best], pa.int64()))
                rows = list(best.values())
                columns = [ids, pa.array([names[k[1]] for k in best], pa.int64()), *[pa.array([r[c] for r in rows], pa.float64()) for c in range(3)], pa.array([r[3] for r in rows], pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "score", "question_overlap", "answer_overlap", "first_word"])

        part = docs.mapInArrow(searched, schema)
        found = part if found is None else found.union(part)
    return found


def benchmark_questions(items: DataFrame) -> list[tuple]:
    """(item id, question, no answer) of a table ``item_id, text``; a benchmark is small enough to list.

    Nothing in such a text tells its answer apart, so all of it counts as the question.
    """
    return [(r.item_id, r.text, "") for r in items.where("text is not null").select("item_id", "text").distinct().collect()]
