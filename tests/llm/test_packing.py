"""Packed sequences hold every token once, and no fewer sequences are possible where certified."""

import itertools
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from mortwx.llm import packing
from mortwx.llm.lengths import context_totals, token_lengths
from mortwx.llm.packing import best_fit, lower_bound, pack, packed_documents, sequences, token_pieces
from mortwx.llm.tokens import CachedTokenizer, tokenizer_file

SOURCE = tokenizer_file("byte_bpe_50k.json")


def fewest(lengths, size):
    for count in range(1, len(lengths) + 1):
        for places in itertools.product(range(count), repeat=len(lengths)):
            if all(sum(x for x, p in zip(lengths, places) if p == k) <= size for k in range(count)):
                return count


def test_bound_never_exceeds_the_optimum():
    rng = random.Random(3)
    for _ in range(60):
        lengths = np.array([rng.randrange(1, 21) for _ in range(rng.randrange(1, 7))])
        best = fewest(lengths.tolist(), 20)
        assert lower_bound(lengths, 20) <= best <= len(best_fit(lengths, 20)[2])


@pytest.fixture
def docs(spark, prose):
    rows = [(k, prose(k, 1 + k * 7 % 300), "x") for k in range(80)] + [(80, None, "x"), (81, "", "x"), (82, prose(1, 2000), None)]
    return spark.createDataFrame(rows, "doc_id long, text string, piece string").repartition(3)


@pytest.mark.parametrize("group, spare", [(50_000, 1), (10, 5)])
def test_every_token_is_placed_once(docs, group, spare):
    size = 256
    ids = {r.doc_id: [*e.ids, 0] for r in docs.collect() for e in [CachedTokenizer(SOURCE).tokenizer.encode(r.text or "", add_special_tokens=False)]}
    rows = pack(token_pieces(docs, SOURCE, 0, size), size, group).collect()
    by_doc, by_sequence = {}, {}
    for r in rows:
        part = np.array(ids[r.doc_id][r.start : r.start + r.length], "<u4")
        assert len(part) == r.length and zlib.crc32(part.tobytes()) == r.ids_crc32
        by_doc.setdefault(r.doc_id, []).append((r.piece, r.start, r.length))
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for doc, own in by_doc.items():
        own.sort()
        assert [p[0] for p in own] == list(range(len(own))) and sum(p[2] for p in own) == len(ids[doc])
        assert all(p[2] == size for p in own[1:]) and [p[1] for p in own] == [sum(q[2] for q in own[:k]) for k in range(len(own))]
    for own in by_sequence.values():
        own.sort()
        assert [p[0] for p in own] == [sum(q[1] for q in own[:k]) for k in range(len(own))] and sum(p[1] for p in own) <= size
    assert len(by_doc) == 83 and len(by_sequence) <= -(-sum(map(len, ids.values())) // size) + spare


def test_no_group_outgrows_its_limit(spark, monkeypatch):
    """Pieces of middling length leave room in every sequence, however often they are packed again."""
    outgrown, calls = spark.sparkContext.accumulator(0), []
    plain = packing._packed

    def watched(size, last):
        pack_group = plain(size, last)

        def packed(group):
            if len(group) > 1_500:
                outgrown.add(1)
            return pack_group(group)

        calls.append(last)
        return packed

    monkeypatch.setattr(packing, "_packed", watched)
    pieces = spark.range(20_000).selectExpr("id row", "id doc_id", "0 piece", "0L start", "400 + pmod(xxhash64(id), 601) length", "0L ids_crc32")
    rows = packing.pack(pieces, 2048, 1_000).groupBy("sequence_id").agg(F.sum("length").alias("n"), F.count("*").alias("pieces")).collect()
    assert sum(r.pieces for r in rows) == 20_000 and max(r.n for r in rows) <= 2048
    assert outgrown.value == 0 and len(calls) > 1
    lengths = np.array([r.length for r in pieces.collect()])
    assert len(rows) <= 1.02 * len(best_fit(lengths, 2048)[2])


def test_sequences_of_ids(docs):
    places = packed_documents(docs, size=512)
    found = {r.sequence_id: r.ids for r in sequences(docs, places).collect()}
    for r in places.collect():
        assert zlib.crc32(np.array(found[r.sequence_id][r.offset : r.offset + r.length], "<u4").tobytes()) == r.ids_crc32


def test_context_totals(docs):
    tokenizer = CachedTokenizer(SOURCE).tokenizer
    sizes = [len(tokenizer.encode(r.text or "", add_special_tokens=False).ids) for r in docs.collect()]
    rows = context_totals(token_lengths(docs)).collect()
    assert sorted(r.n_tokens for r in rows) == sorted(set(sizes))
    for r in rows:
        assert r.n_docs == sizes.count(r.n_tokens) and r.docs_longer == sum(s > r.n_tokens for s in sizes)
        assert r.total_truncated == sum(min(s, r.n_tokens) for s in sizes)
        assert r.total_fitting == sum(s for s in sizes if s <= r.n_tokens)
        assert abs(r.quantile - sum(s <= r.n_tokens for s in sizes) / len(sizes)) < 1e-12


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert packed_documents(empty).collect() == [] and context_totals(token_lengths(empty)).collect() == []
