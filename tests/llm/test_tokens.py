"""Cached encoding gives the ids that the tokenizer gives for whole texts."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from mortwx.llm import words
from mortwx.llm.tokens import CachedTokenizer, tokenizer_file

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
CACHED = {name: CachedTokenizer(tokenizer_file(name)) for name in FILES}


def encoded(name, texts):
    out = []
    for _, _, data, offsets in words.slices(pa.array(texts, pa.string()), 200):
        ids, bounds = CACHED[name].encode(data, offsets)
        out += [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])]
    return out


FRESH = {name: Tokenizer.from_str(tokenizer_file(name)) for name in FILES}


def direct(name, texts):
    return [e.ids for e in FRESH[name].encode_batch([t or "" for t in texts], add_special_tokens=False)]


ODD = [
    None, "", " ", "\n\n", "a", " a", "a ", "  a  b \t c\r\n", "it's  we'LL 'd", "x  y    z", "　  a   b", "“q” – w  e",
    "é ́x", "A\x1c \x1d b", "<|endoftext|> <|startoftext|>x", "ÀÉ ΣΑΣ ΣΑΣ. İ ß", "12 345 6.7", "z" * 5000, "é è " * 50, "👩‍👩‍👧 👍🏽 ‍ x", "\x00 \x00", "\u0085 \u0085  a",
]


@pytest.mark.parametrize("name", FILES)
def test_odd_texts(name):
    assert encoded(name, ODD) == direct(name, ODD)
    assert encoded(name, ODD[::-1]) == direct(name, ODD[::-1])  # now from the cache


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(st.sampled_from("ab' \n\t  é́S1.　"), max_size=30), max_size=8))
def test_any_mixture_of_spaces_and_letters(texts):
    for name in FILES:
        assert encoded(name, texts) == direct(name, texts)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.lists(st.sampled_from(["<|endoftext|>", "<|startoftext|>", "<|endof", "text|>", " ", "a.", "é"]), max_size=5).map("".join), max_size=6))
def test_texts_that_hold_special_tokens(texts):
    for name in FILES:
        assert encoded(name, texts) == direct(name, texts)


def test_no_texts():
    ids, bounds = CACHED[FILES[0]].encode(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    assert len(ids) == 0 and bounds.tolist() == [0]
