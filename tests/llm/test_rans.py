"""Token-id segments and files: exact round trips, partial decoding and damage."""

import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mortwx.llm import rans
from mortwx.llm.tokens import CachedTokenizer, tokenizer_file


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 3), max_size=1500))
def test_any_ids_come_back(ids):
    ids = np.array(ids, np.uint32)
    assert (rans.decode_ids(rans.encode_ids(ids)) == ids).all()


def test_skewed_ids_take_little_space_and_blocks_decode_alone():
    ids = np.minimum(np.random.default_rng(1).geometric(0.4, 100_000), 60_000).astype(np.uint32)
    segment = rans.encode_ids(ids)
    _, counts = np.unique(ids, return_counts=True)
    entropy = -(counts * np.log2(counts / len(ids))).sum() / 8
    assert len(segment) < 1.1 * entropy + 20 * (len(ids) / rans.BLOCK_IDS + 1)
    size = rans.BLOCK_IDS
    assert (rans.decode_ids(segment, 3, 7) == ids[3 * size : 7 * size]).all()
    assert (rans.decode_ids(segment, len(ids) // size) == ids[len(ids) // size * size :]).all()


def test_damage_is_noticed():
    segment = bytearray(rans.encode_ids(np.arange(5000, dtype=np.uint32)))
    segment[-9] ^= 1
    with pytest.raises(ValueError):
        rans.decode_ids(bytes(segment))


@pytest.mark.parametrize("segment_ids", [1 << 21, 50])
def test_files_keep_every_document_in_order(spark, prose, tmp_path, monkeypatch, segment_ids):
    monkeypatch.setattr(rans, "SEGMENT_IDS", segment_ids)
    rows = [(k * 37 % 101, prose(k, k % 60)) for k in range(101)] + [(500, None), (501, ""), (502, prose(3, 3000)), (7, "again"), (None, "no id")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, start int").repartition(4)
    rans.write_token_files(docs, f"{tmp_path}/ids")
    found = sorted(rans.read_token_files(spark, f"{tmp_path}/ids").collect(), key=lambda r: r.start)
    tokenizer = CachedTokenizer(tokenizer_file("word_bpe_49k.json")).tokenizer
    expected = {(d, np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], "<u4").tobytes()) for d, t in rows}
    assert {(r.doc_id, bytes(r.ids)) for r in found} == expected and len(found) == len(rows)
    assert [r.doc_id for r in found] == sorted((r[0] for r in rows), key=lambda d: (d is not None, d))
    assert [r.start for r in found] == [sum(len(q.ids) // 4 for q in found[:k]) for k in range(len(found))]


def test_no_documents(spark, tmp_path):
    rans.write_token_files(spark.createDataFrame([], "doc_id long, text string"), f"{tmp_path}/none")
    assert rans.read_token_files(spark, f"{tmp_path}/none").collect() == []
    assert zlib.crc32(b"") == 0
