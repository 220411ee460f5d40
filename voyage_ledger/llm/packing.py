"""Packing of tokenised documents into training windows.

Documents arrive one by one.  A level array counts the partly filled windows
by how full they are; each document goes to the level for which the sum of
the squared counts is least afterwards (Csirik et al., "On the Sum-of-Squares
Algorithm for Bin Packing", 2006), which keeps gaps of all sizes at hand.  A
document longer than a window first fills windows of its own.  What is left
open when a task ends is poured together, so nearly no padding remains.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voyage_ledger.llm.tokens import shared_encoder
from voyage_ledger.llm.words import slices

WINDOW = 4096
END_OF_TEXT = 2
#: (row, start in the document, ids) of a part of a document.
Piece = tuple[int, int, np.ndarray]


class Packer:
    """Packs pieces into windows and hands out those that are complete."""

    def __init__(self, window: int = WINDOW):
        self.window = window
        self.levels = np.zeros(window + 1, dtype=np.int64)
        self.open: dict[int, list[list[Piece]]] = {}

    def place(self, piece: Piece) -> list[Piece] | None:
        """Puts a piece of at most a window where the squares grow least;
        returns the window if that fills it."""
        size, n = len(piece[2]), self.levels
        change = 2 * (n[size:] - n[: self.window + 1 - size]) + 2
        change[-1] = 1 - 2 * n[self.window - size]
        change[n[: self.window + 1 - size] == 0] = np.iinfo(np.int64).max
        change[0] = 2 * n[size] + 1 if size < self.window else 0
        level = int(change.argmin())
        pieces = self.open[level].pop() if level else []
        pieces.append(piece)
        n[level] -= level > 0
        if level + size == self.window:
            return pieces
        n[level + size] += 1
        self.open.setdefault(level + size, []).append(pieces)
        return None

    def close(self) -> Iterator[list[Piece]]:
        """What is still open, cut into full windows and, at the end, into
        windows whose length is a power of two, which need no padding."""
        rest = [p for level in sorted(self.open) for pieces in self.open[level] for p in pieces]
        left = sum(len(ids) for _, _, ids in rest)
        rest.reverse()
        while left:
            room = self.window if left >= self.window else 1 << (left.bit_length() - 1)
            left, pieces = left - room, []
            while room:
                row, start, ids = rest.pop()
                pieces.append((row, start, ids[:room]))
                if len(ids) > room:
                    rest.append((row, start + room, ids[room:]))
                room -= min(room, len(ids))
            yield pieces


def _pack(vocabulary, window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(vocabulary.value)
        packer, names, sizes = Packer(window), [], []
        sequence = TaskContext.get().partitionId() << 40
        out: list[tuple] = []

        def add(pieces: list[Piece]) -> None:
            nonlocal sequence
            at = 0
            for row, start, ids in pieces:
                out.append((names[row], start, len(ids), ids.astype("<u4").tobytes(), sizes[row], sequence, at))
                at += len(ids)
            sequence += 1

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*rows, strict=True)) if rows else [()] * 7
            kinds = [id_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                names=["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        id_type = pa.int64()
        for batch in batches:
            id_type = batch["id"].type
            own = batch["id"].to_pylist()
            for piece in slices(batch["text"]):
                ids, first = encoder.encode(piece)
                for i in range(len(first) - 1):
                    tokens = np.append(ids[first[i] : first[i + 1]], np.uint32(END_OF_TEXT))
                    row = len(names)
                    names.append(own[piece.first + i])
                    sizes.append(len(tokens))
                    whole = len(tokens) - len(tokens) % window
                    for start in range(0, whole, window):
                        add([(row, start, tokens[start : start + window])])
                    if whole < len(tokens) and (full := packer.place((row, whole, tokens[whole:]))):
                        add(full)
                    if len(out) >= 2000:
                        yield batch_of(out)
                        out.clear()
        for pieces in packer.close():
            add(pieces)
        if out:
            yield batch_of(out)
    return run


def pack_documents(docs: DataFrame, vocabulary_json: str, id_col: str = "doc_id", text_col: str = "text",
                   window: int = WINDOW) -> DataFrame:
    """One row per piece: id, start, length, ids, doc_tokens, sequence_id, offset.

    A document's tokens are the ids of its text (`vocabulary_json` is the
    content of a tokenizer file) and END_OF_TEXT.  A piece has `length` of
    them from `start` on, as little-endian 32-bit numbers in `ids`, and lies at
    `offset` of its sequence.  Sequences are full, but for a few per task whose
    length is a power of two.  A NULL or empty text is END_OF_TEXT alone;
    repeated rows are packed as often as they occur.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(vocabulary_json)
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _pack(vocabulary, window), f"id {kind}, start long, length long, ids binary, doc_tokens long, "
        "sequence_id long, offset long").withColumnRenamed("id", id_col)
