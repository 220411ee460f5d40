"""Token ids of many texts, with each distinct word encoded once per worker.

The vocabulary splits texts before it merges letters, and never across the
places where this module cuts: at spaces, around digits, and between ASCII
letters and punctuation other than an apostrophe.  So the ids of a text are
those of its pieces in order, and frequent pieces are looked up.
"""

from __future__ import annotations

import functools
import itertools
import os

import numpy as np
from tokenizers import Tokenizer

from voyage_ledger.llm.words import Slice, hash_ranges

_LETTER, _DIGIT, _MARK, _SPACE, _OTHER = range(5)
_KIND = np.full(256, _OTHER, dtype=np.uint8)
for _b in range(33, 127):
    _KIND[_b] = _LETTER if chr(_b).isalpha() else _DIGIT if chr(_b).isdigit() else _OTHER if _b == 39 else _MARK
_KIND[list(b" \t\n\x0b\x0c\r")] = _SPACE
#: _CUT[a, b]: a piece ends between a byte of kind a and one of kind b.
_CUT = np.zeros((5, 5), dtype=bool)
_CUT[:3, :3] = ~np.eye(3, dtype=bool)
_CUT[_DIGIT, _DIGIT] = True
_CUT[_SPACE, :] = _CUT[:, _SPACE] = True


class Encoder:
    """Encodes slices of texts with a word-based vocabulary (in its JSON form)."""

    #: Pieces remembered before the memory starts anew, to bound its size.
    MOST_PIECES = 1_000_000

    def __init__(self, vocabulary: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.specials = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._forget()

    def _forget(self) -> None:
        #: Hashes of the known pieces, sorted, and where the ids of each lie.
        self.keys = np.zeros(0, dtype=np.uint64)
        self.starts, self.lengths = np.zeros(0, dtype=np.int32), np.zeros(0, dtype=np.int32)
        self.ids = np.zeros(0, dtype=np.uint32)

    def _ids(self, piece: bytes) -> list[int]:
        if piece.isalpha() and piece.isascii():
            return [t.id for t in self.tokenizer.model.tokenize(piece.decode().lower())]
        return self.tokenizer.encode(piece.decode(), add_special_tokens=False).ids

    def _learn(self, keys: np.ndarray, pieces: list[bytes]) -> None:
        """Remembers new pieces, which come in the order of their hashes."""
        found = [self._ids(piece) for piece in pieces]
        lengths = np.array([len(x) for x in found], dtype=np.int32)
        starts = len(self.ids) + np.cumsum(lengths) - lengths
        at = np.searchsorted(self.keys, keys)
        self.keys = np.insert(self.keys, at, keys)
        self.starts = np.insert(self.starts, at, starts)
        self.lengths = np.insert(self.lengths, at, lengths)
        self.ids = np.concatenate((self.ids, np.fromiter(itertools.chain.from_iterable(found), dtype=np.uint32)))

    def encode(self, piece: Slice) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a slice, and for each text where its own begin."""
        data, offsets = piece.data, piece.offsets
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        raw = data.tobytes()
        if any(s in raw for s in self.specials):
            return self._encode_plainly(raw, offsets)
        if len(self.keys) > self.MOST_PIECES:
            self._forget()
        kind = _KIND[data]
        begins = np.ones(len(data), dtype=bool)
        begins[1:] = _CUT[kind[:-1], kind[1:]]
        begins[offsets[:-1][offsets[:-1] < len(data)]] = True
        starts = np.flatnonzero(begins)
        stops = np.append(starts[1:], len(data))
        full = kind[starts] != _SPACE
        starts, stops = starts[full], stops[full]
        hashes = hash_ranges(data, starts, stops)
        distinct, sample, which = np.unique(hashes, return_index=True, return_inverse=True)
        new = np.searchsorted(self.keys, distinct) == np.searchsorted(self.keys, distinct, side="right")
        if new.any():
            self._learn(distinct[new], [raw[a:b] for a, b in zip(starts[sample[new]], stops[sample[new]], strict=True)])
        pieces = np.searchsorted(self.keys, distinct)[which]
        lengths = self.lengths[pieces]
        ends = np.concatenate(([0], np.cumsum(lengths)))
        ids = self.ids[np.arange(ends[-1]) + np.repeat(self.starts[pieces] - ends[:-1], lengths)]
        return ids, ends[np.searchsorted(starts, offsets)]

    def _encode_plainly(self, raw: bytes, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        found = [np.array(self.tokenizer.encode(raw[a:b].decode(), add_special_tokens=False).ids, dtype=np.uint32)
                 for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        return np.concatenate(found), np.concatenate(([0], np.cumsum([len(x) for x in found])))


@functools.lru_cache(maxsize=1)
def shared_encoder(vocabulary: str) -> Encoder:
    """The encoder of this process, which later tasks take over with its memory."""
    return Encoder(vocabulary)
