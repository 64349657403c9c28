"""Token ids of whole texts, with a cache of the pieces that texts are made of.

Byte-level and word-level BPE tokenizers never join a character with the white space after
it, nor a letter with the punctuation after it, apostrophes aside. A text can be cut there, its pieces encoded one by one, and the ids put together again.
Most pieces recur, so nearly all ids come from a table instead of the tokenizer.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa

from mortwx.llm import words

# Pieces kept by each worker process, and the most ids a kept piece has: 60 MB in all.
SLOTS = 1 << 21
WIDTH = 8

# Texts encoded at once, in bytes.
SLICE_BYTES = 1 << 20

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_PUNCTUATION = np.zeros(256, bool)
_PUNCTUATION[list(b'!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~')] = True


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer's JSON file, read once and sent to the workers.

    ``folder`` defaults to the one that the environment variable TOKENIZER_DIR names.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def _cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where pieces begin: at each text, at white space behind a plain character, and at
    punctuation behind an ASCII letter.

    No cut follows a control character, nor a character whose first byte also leads to
    white space beyond ASCII: there the white space may belong together.
    """
    begin = np.zeros(len(data) + 1, bool)
    space = words.SPACE[data]
    begin[1:-1] = space[1:] & ~space[:-1] & (data[:-1] > 0x20)
    for lead, length in ((0xC2, 2), (0xE1, 3), (0xE2, 3), (0xE3, 3)):
        after = np.flatnonzero(data == lead) + length
        begin[after[after < len(begin)]] = False
    begin[1:-1] |= _LETTER[data[:-1]] & _PUNCTUATION[data[1:]]
    begin[offsets] = True
    return np.flatnonzero(begin[:-1])


class CachedTokenizer:
    """Encodes Arrow string arrays with a ``tokenizers`` file, to the ids that it gives for whole texts."""

    def __init__(self, source: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(source)
        # texts that hold one of these are encoded whole, since it may end up in several pieces
        self.added = [t.content.encode("utf-8") for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.keys = np.zeros(SLOTS, np.uint64)
        self.lengths = np.zeros(SLOTS, np.uint8)
        self.ids = np.zeros((SLOTS, WIDTH), np.uint32 if self.tokenizer.get_vocab_size() > 1 << 16 else np.uint16)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in ``data``, and per text where its ids begin (one more at the end)."""
        raw = data.tobytes()
        if not (whole := self._with_added_tokens(raw, offsets)):
            return self._encode_pieces(data, offsets)
        parts, counts, first = [], [], 0
        for text in [*whole, len(offsets) - 1]:
            span = offsets[first : text + 1]
            ids, bounds = self._encode_pieces(data[span[0] : span[-1]], span - span[0])
            parts.append(ids)
            counts.append(np.diff(bounds))
            if text < len(offsets) - 1:
                ids = self.tokenizer.encode(raw[offsets[text] : offsets[text + 1]].decode("utf-8"), add_special_tokens=False).ids
                parts.append(np.array(ids, np.uint32))
                counts.append([len(ids)])
            first = text + 1
        return np.concatenate(parts), np.concatenate([[0], *counts]).cumsum()

    def _with_added_tokens(self, raw: bytes, offsets: np.ndarray) -> list[int]:
        """The texts in which an added token stands, in ascending order."""
        found: set[int] = set()
        for token in self.added:
            at = raw.find(token)
            while at >= 0:
                text = int(np.searchsorted(offsets, at, "right")) - 1
                if at + len(token) <= offsets[text + 1]:
                    found.add(text)
                    at = int(offsets[text + 1]) - 1
                at = raw.find(token, at + 1)
        return sorted(found)

    def _encode_pieces(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts = _cuts(data, offsets)
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        ends = np.append(starts[1:], len(data))
        coded = pa.array(words.word_hashes(data, starts, ends, fold=False)).dictionary_encode()
        hashes, which = coded.dictionary.to_numpy(), coded.indices.to_numpy()
        first = np.zeros(len(hashes), np.int64)
        first[which[::-1]] = np.arange(len(which))[::-1]

        slots = (hashes & np.uint64(SLOTS - 1)).astype(np.int64)
        known = (self.keys[slots] == hashes) & (self.lengths[slots] > 0)
        lengths = np.where(known, self.lengths[slots], 0).astype(np.int64)
        cached = self.ids[slots[known]]
        parts = [cached[np.arange(WIDTH) < lengths[known][:, None]].astype(np.uint32)]
        order = [np.flatnonzero(known)]
        if len(new := np.flatnonzero(~known)):
            raw = data.tobytes()
            pieces = [raw[a:b].decode("utf-8") for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist())]
            found = [e.ids for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
            lengths[new] = [len(x) for x in found]
            parts.append(np.fromiter(chain.from_iterable(found), np.uint32, lengths[new].sum()))
            order.append(new)
            self._keep(hashes[new], slots[new], lengths[new], parts[-1])
        order, flat = np.concatenate(order), np.concatenate(parts)
        begins = np.zeros(len(hashes), np.int64)
        begins[order] = np.concatenate([[0], np.cumsum(lengths[order])[:-1]])

        counts = lengths[which]
        bounds = np.concatenate([[0], np.cumsum(counts)])
        ids = flat[np.arange(bounds[-1]) + np.repeat(begins[which] - bounds[:-1], counts)]
        return ids, bounds[np.searchsorted(starts, offsets)]

    def _keep(self, hashes: np.ndarray, slots: np.ndarray, lengths: np.ndarray, flat: np.ndarray) -> None:
        """Stores short pieces, each in its one slot; what was there goes."""
        begins = np.cumsum(lengths) - lengths
        short = np.flatnonzero((lengths > 0) & (lengths <= WIDTH))
        _, last = np.unique(slots[short][::-1], return_index=True)
        short = short[::-1][last]
        at = np.minimum(begins[short, None] + np.arange(WIDTH), len(flat) - 1)
        self.keys[slots[short]], self.lengths[slots[short]], self.ids[slots[short]] = hashes[short], lengths[short], flat[at]


_ready: dict[int, CachedTokenizer] = {}


def cached_tokenizer(source: str) -> CachedTokenizer:
    """The worker process's own tokenizer for this file; its cache outlives the task."""
    if hash(source) not in _ready:
        _ready.clear()
        _ready[hash(source)] = CachedTokenizer(source)
    return _ready[hash(source)]


def encoded(source: str, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, ids, bounds per text) of each slice of a string array; NULL counts as empty."""
    tokenizer = cached_tokenizer(source)
    for first, _, data, offsets in words.slices(texts, SLICE_BYTES):
        yield first, *tokenizer.encode(data, offsets)
