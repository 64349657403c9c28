"""An interpolated modified Kneser-Ney model of word pairs, and what it thinks of texts.

Spark counts the pairs of neighbouring words. They are dealt to shards by their first word, and each
shard is written to the shared folder as an array of sorted pair hashes and one of counts. Each word's
own counts lie in such arrays too. To score texts, workers map these files into memory and look up the
pairs of many texts at once, one shard after the other. So a model of any size needs no more memory
than a shard, and the driver only sees a few totals.

Words are told apart by 48 bits of their hashes: among ten million words, about one pair of words in
five corpora shares a hash.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mortwx.llm import words
from mortwx.llm.storage import shared_folder

# Text bytes per shard, and word pairs that a worker holds before it passes them on.
SHARD_BYTES = 1 << 23
PAIRS = 1 << 20
# Tokens that are looked up at once.
TOKENS = 1 << 19

ID_BITS = 48
# What stands before the first word and behind the last one.
START, END = 1, 2
# A word's counts: how often it stands before a token, with how many tokens once, twice and more
# often, and behind how many different tokens it stands.
FIELDS = 5


def word_ids(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of the words of each text in lower case (A-Z), and the index of each text's first word."""
    starts, ends, firsts = words.word_bounds(data, offsets)
    return (words.word_hashes(data, starts, ends) >> np.uint64(64 - ID_BITS)) | np.uint64(4), firsts


def token_pairs(ids: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each token, an end behind every text included, with the one before it."""
    return np.insert(ids, firsts[:-1], np.uint64(START)), np.insert(ids, firsts[1:], np.uint64(END))


def pair_hashes(before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return words.mix(before * np.uint64(0x9E3779B97F4A7C15) + tokens)


def six_bytes(ids: np.ndarray) -> bytes:
    return ids.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def from_six_bytes(data: list[bytes]) -> np.ndarray:
    raw = np.frombuffer(b"".join(data), np.uint8).reshape(-1, 6)
    return np.hstack([raw, np.zeros((len(raw), 2), np.uint8)]).view("<u8").ravel()


def smallest(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(int(counts.max(initial=0))))


@dataclass
class PairModel:
    """Where the arrays lie, how pairs and words are dealt to them, and totals over all of them."""

    folder: str
    shards: int
    parts: int
    busy: np.ndarray  # words before very many tokens, whose pairs share out over several shards
    spread: np.ndarray
    tokens: int = 0
    known: int = 0
    pair_discounts: np.ndarray = None
    word_discounts: np.ndarray = None
    pair_kinds: int = 0
    unseen: float = 1.0  # probability of a token that no training text has, without its context

    def shard(self, before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        shard = words.mix(before) % np.uint64(self.shards)
        if len(self.busy):
            at = np.minimum(np.searchsorted(self.busy, before), len(self.busy) - 1)
            shared = np.flatnonzero(self.busy[at] == before)
            shard[shared] = (shard[shared] + words.mix(tokens[shared]) % self.spread[at[shared]]) % np.uint64(self.shards)
        return shard.astype(np.int64)

    def part(self, ids: np.ndarray) -> np.ndarray:
        return (words.mix(ids) % np.uint64(self.parts)).astype(np.int64)

    def write(self, name: str, keys: np.ndarray, counts: np.ndarray) -> None:
        """Both arrays appear whole or not at all, also when a task runs twice."""
        for kind, array in (("keys", keys), ("counts", smallest(counts))):
            path = f"{self.folder}/{name}.{kind}.npy"
            started = f"{path}.{uuid.uuid4().hex}"
            with open(started, "wb") as file:
                np.save(file, array)
            os.replace(started, path)

    def find(self, name: str, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the ascending ``keys`` a mapped array has, and their counts."""
        path = f"{self.folder}/{name}.keys.npy"
        if not os.path.exists(path):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        stored = np.load(path, mmap_mode="r")
        at = np.minimum(np.searchsorted(stored, keys), len(stored) - 1)
        found = np.flatnonzero(stored[at] == keys)
        return found, np.load(f"{self.folder}/{name}.counts.npy", mmap_mode="r")[..., at[found]].astype(np.int64)

    def look_up(self, kind: str, places: np.ndarray, keys: np.ndarray, fields: int = 1) -> np.ndarray:
        """Counts of all ``keys``, zero for those that are not stored; ``places`` are their shards."""
        counts = np.zeros((fields, len(keys)), np.int64)
        order = np.lexsort((keys, places))
        bounds = np.flatnonzero(np.diff(places[order], prepend=-1, append=-1))
        for a, b in zip(bounds[:-1], bounds[1:]):
            found, values = self.find(f"{kind}-{places[order[a]]}", keys[order[a:b]])
            counts[:, order[a:b][found]] = values
        return counts

    def log_probabilities(self, before: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Of each token behind the one before it: the decimal logarithm of its probability, and how
        often the training texts have the token."""
        ids, places = np.unique(np.concatenate([before, tokens, np.array([START], np.uint64)]), return_inverse=True)
        counts = self.look_up("words", self.part(ids), ids, FIELDS)
        context, token = counts[:, places[: len(before)]], counts[:, places[len(before) : -1]]
        hashes, first, places_of_pairs = np.unique(pair_hashes(before, tokens), return_index=True, return_inverse=True)
        pairs = self.look_up("pairs", self.shard(before[first], tokens[first]), hashes)[0, places_of_pairs]

        alone = self.unseen + np.maximum(token[4] - self.word_discounts[np.minimum(token[4], 3)], 0) / max(self.pair_kinds, 1)
        left = self.pair_discounts[1:] @ context[1:4]
        seen = np.maximum(pairs - self.pair_discounts[np.minimum(pairs, 3)], 0)
        chance = np.where(context[0] > 0, (seen + left * alone) / np.maximum(context[0], 1), alone)
        often = np.where(tokens == END, counts[0, np.searchsorted(ids, START)], token[0])  # as many ends as starts
        return np.log10(chance), often


def discounts(kinds: np.ndarray) -> np.ndarray:
    """What modified Kneser-Ney smoothing takes off counts of 0, 1, 2 and more, from the numbers of
    things counted once to four times; half a count's worth where a small corpus cannot tell."""
    n = [0, *kinds.tolist()]
    share = n[1] / max(n[1] + 2 * n[2], 1)
    found = [k - (k + 1) * share * n[k + 1] / n[k] if n[k] and n[k + 1] else -1 for k in (1, 2, 3)]
    return np.array([0.0, *[d if 0 <= d <= k else k / 2 for k, d in enumerate(found, 1)]])


def _text_batches(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, int, int, np.ndarray, np.ndarray]]:
    """(batch, first row, end row, word ids, first words) of runs of texts."""
    for batch in batches:
        for first, end, data, offsets in words.slices(batch.column(column)):
            yield batch, first, end, *word_ids(data, offsets)


def _merged(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in ascending order, their summed counts and where each first stood."""
    order = np.argsort(keys, kind="stable")
    heads = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
    sums = np.zeros((*counts.shape[:-1], len(heads)), np.int64)
    for summed, row in zip(np.atleast_2d(sums), np.atleast_2d(counts)) if len(heads) else ():
        summed[:] = np.add.reduceat(row[order], heads)
    return keys[order[heads]], sums, order[heads]


PAIR_ROWS = "shard long, before binary, runs binary, tokens binary, counts binary"
WORD_ROWS = "part long, ids binary, counts binary"


def _pair_rows(model: PairModel, before: np.ndarray, tokens: np.ndarray) -> pa.RecordBatch:
    _, counts, first = _merged(pair_hashes(before, tokens), np.ones(len(before), np.int64))
    before, tokens = before[first], tokens[first]
    shards = model.shard(before, tokens)
    order = np.lexsort((before, shards))
    before, tokens, counts, shards = before[order], tokens[order], counts[order], shards[order]
    bounds = np.flatnonzero(np.diff(shards, prepend=-1, append=-1))
    rows = []
    for a, b in zip(bounds[:-1], bounds[1:]):
        heads = np.flatnonzero(np.diff(before[a:b], prepend=np.uint64(0)))
        runs = np.diff(heads, append=b - a).astype(np.int32)
        rows.append((int(shards[a]), six_bytes(before[a:b][heads]), runs.tobytes(), six_bytes(tokens[a:b]), counts[a:b].astype(np.int32).tobytes()))
    kinds = [pa.int64(), *[pa.binary()] * 4]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["shard", "before", "runs", "tokens", "counts"])


def _word_rows(parts: np.ndarray, ids: np.ndarray, counts: np.ndarray, totals: np.ndarray) -> pa.Table:
    """Counts of words by part, and ``totals`` as part -1."""
    order = np.argsort(parts, kind="stable")
    bounds = np.flatnonzero(np.diff(parts[order], prepend=-1, append=-1))
    rows = [(-1, b"", totals.astype(np.int64).tobytes())]
    rows += [(int(parts[order[a]]), six_bytes(ids[order[a:b]]), counts[:, order[a:b]].astype(np.int64).tobytes()) for a, b in zip(bounds[:-1], bounds[1:])]
    return pa.table([pa.array(c, k) for c, k in zip(zip(*rows), [pa.int64(), pa.binary(), pa.binary()])], ["part", "ids", "counts"])


def _times(counts: np.ndarray) -> np.ndarray:
    """How many of ``counts`` are 1, 2, 3 and 4."""
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5]


def train(docs: DataFrame, text_col: str = "text") -> PairModel:
    """Counts all texts of ``docs`` and writes the model to the session's shared folder, which every
    worker must reach as a path."""
    spark = docs.sparkSession
    place = urlsplit(shared_folder(spark))
    if place.scheme not in ("", "file"):
        raise ValueError(f"workers cannot map files in {place.geturl()}: the checkpoint folder must be a mounted one")
    texts = docs.select(F.col(text_col).alias("text"))
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    shards = size // SHARD_BYTES + 1
    model = PairModel(f"{place.path}/{uuid.uuid4().hex}", shards, shards // 4 + 1, np.zeros(0, np.uint64), np.zeros(0, np.uint64))
    os.makedirs(model.folder)

    if shards > 1:
        # words before so many tokens that their pairs would fill half a shard, by a share of the texts
        def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for _, _, _, ids, _ in _text_batches(batches, "text"):
                found, times = np.unique(ids, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int64)), pa.array(times)], ["id", "times"])

        shares = texts.sample(max(1 / 256, min(1.0, (1 << 23) / size)), seed=7).mapInArrow(counted, "id long, times long").groupBy("id").agg(F.sum("times").alias("times"))
        total = shares.agg(F.coalesce(F.sum("times"), F.lit(0)) + 1).first()[0]
        busy = sorted(tuple(r) for r in shares.where(F.col("times") * 2 * shards > total).collect())  # at most two a shard
        model.busy = np.array([i for i, _ in busy], np.uint64)
        model.spread = np.array([min(shards, -(-4 * n * shards // total)) for _, n in busy], np.uint64)

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for _, _, _, ids, firsts in _text_batches(batches, "text"):
            held.append(token_pairs(ids, firsts))
            count += len(held[-1][0])
            if count >= PAIRS:
                yield _pair_rows(model, *map(np.concatenate, zip(*held)))
                held, count = [], 0
        if count:
            yield _pair_rows(model, *map(np.concatenate, zip(*held)))

    def pair_shard(key: tuple, rows: pa.Table) -> pa.Table:
        runs = np.frombuffer(b"".join(rows["runs"].to_pylist()), np.int32)
        before = np.repeat(from_six_bytes(rows["before"].to_pylist()), runs)
        tokens = from_six_bytes(rows["tokens"].to_pylist())
        counts = np.frombuffer(b"".join(rows["counts"].to_pylist()), np.int32).astype(np.int64)
        hashes, counts, first = _merged(pair_hashes(before, tokens), counts)
        model.write(f"pairs-{key[0].as_py()}", hashes, counts)
        before, tokens = before[first], tokens[first]
        fields = np.zeros((FIELDS, 2 * len(counts)), np.int64)
        for k, field in enumerate((counts, counts == 1, counts == 2, counts > 2)):
            fields[k, : len(counts)] = field
        fields[4, len(counts) :] = 1
        ids, sums, _ = _merged(np.concatenate([before, tokens]), fields)
        return _word_rows(model.part(ids), ids, sums, np.concatenate([_times(counts), [len(counts)], np.zeros(7, np.int64)]))

    def word_part(key: tuple, rows: pa.Table) -> pa.Table:
        if key[0].as_py() < 0:
            totals = sum(np.frombuffer(t, np.int64) for t in rows["counts"].to_pylist())
        else:
            counts = [np.frombuffer(c, np.int64).reshape(FIELDS, -1) for c in rows["counts"].to_pylist()]
            ids, counts, _ = _merged(from_six_bytes(rows["ids"].to_pylist()), np.hstack(counts))
            model.write(f"words-{key[0].as_py()}", ids, counts)
            totals = np.concatenate([np.zeros(5, np.int64), _times(counts[4]), [(counts[4] > 2).sum(), counts[0].sum(), (counts[0] > 0).sum()]])
        return pa.table({"totals": pa.array([totals.tolist()], pa.list_(pa.int64()))})

    found = texts.mapInArrow(pairs, PAIR_ROWS).groupBy("shard").applyInArrow(pair_shard, WORD_ROWS)
    found = found.groupBy("part").applyInArrow(word_part, "totals array<long>")
    sums = found.select(F.posexplode("totals").alias("place", "value")).groupBy("place").agg(F.sum("value")).collect()
    totals = np.zeros(12, np.int64)
    for place, value in sums:
        totals[place] = value
    model.pair_discounts, model.word_discounts = discounts(totals[:4]), discounts(totals[5:9])
    model.pair_kinds, model.tokens, model.known = (int(totals[k]) for k in (4, 10, 11))
    if model.pair_kinds:
        left = model.word_discounts[1:] @ np.array([totals[5], totals[6], totals[9]])
        model.unseen = float(left / model.pair_kinds / (model.known + 1))
    return model


def log_likelihoods(docs: DataFrame, model: PairModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What the model thinks of each text: ``doc_id, n_tokens, n_known, train_tokens, base_score, score,
    perplexity``.

    ``score`` is the decimal logarithm of the text's probability and ``base_score`` that of a model of
    single tokens with half a count added to each. ``n_known`` counts tokens that the training texts
    have. A NULL text is an empty one, which has its end as only token. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, held, count = shared.value, [], 0

        def results() -> pa.RecordBatch:
            before, tokens = (np.concatenate([h[k] for h in held]) for k in (1, 2))
            sizes = np.concatenate([h[3] for h in held])
            scores, often = model.log_probabilities(before, tokens)
            owner = np.repeat(np.arange(len(sizes)), sizes)
            base = np.log10((often + 0.5) / (model.tokens + 0.5 * (model.known + 1)))
            sums = [np.bincount(owner, x, len(sizes)) for x in (often > 0, base, scores)]
            ids = pa.concat_arrays([h[0] for h in held])
            columns = [ids, pa.array(sizes), pa.array(sums[0].astype(np.int64)), pa.array(sums[1]), pa.array(sums[2])]
            return pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "n_known", "base_score", "score"])

        for batch, first, end, ids, firsts in _text_batches(batches, "text"):
            held.append((batch.column("doc_id").slice(first, end - first), *token_pairs(ids, firsts), np.diff(firsts) + 1))
            count += len(held[-1][1])
            if count >= TOKENS:
                yield results()
                held, count = [], 0
        if held:
            yield results()

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    found = rows.mapInArrow(scored, f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double")
    perplexity = F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens"))
    return found.select("doc_id", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score", perplexity.alias("perplexity"))
