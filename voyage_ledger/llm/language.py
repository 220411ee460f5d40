"""Language identification by cross-parsing.

Labelled text of each language becomes a suffix automaton, which knows every
string that occurs in it.  A new text is parsed into the longest phrases that
each automaton knows; the language that needs the fewest, weighed by the
logarithm of the size of its labelled text, is the closest one (Ziv and
Merhav, "A measure of relative entropy", 1993).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voyage_ledger.llm.words import LOWER, Slice, slices, with_columns, with_fields
from pyspark.sql import types as T

#: Bytes of labelled text per language, and documents that they come from.
SAMPLE_BYTES, SAMPLE_DOCS = 20_000, 60
#: Texts are parsed in stretches of this many bytes, side by side.
STRETCH = 256
CLASSES = 64
_BREAK = np.uint32(1 << 31)


class Languages(NamedTuple):
    """Names, what a phrase costs in each, the class of each byte, the start
    states and the transitions of all automata in one table."""
    names: list[str]
    costs: np.ndarray
    classes: np.ndarray
    roots: np.ndarray
    table: np.ndarray


def byte_classes(sample: bytes) -> np.ndarray:
    """Letters have a class each, digits share one, as do spaces and marks; the
    last class is for bytes that are rare in the sample."""
    classes = np.full(256, CLASSES - 1, dtype=np.uint32)
    classes[:128] = 2
    classes[list(b" \t\n\x0b\x0c\r")] = 0
    classes[48:58] = 1
    classes[97:123] = np.arange(3, 29)
    counts = np.bincount(np.frombuffer(sample, np.uint8), minlength=256)[128:]
    common = [b for b in np.argsort(-counts, kind="stable")[: CLASSES - 30] if counts[b]]
    classes[128 + np.array(common, dtype=int)] = np.arange(29, 29 + len(common))
    return classes[LOWER]


def suffix_automaton(text: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that knows all parts of `text`."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in text:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in moves[p]:
            moves[p][c] = new
            p = link[p]
        if p >= 0:
            q = moves[p][c]
            if length[p] + 1 == length[q]:
                link[new] = q
            else:
                clone = len(moves)
                moves.append(dict(moves[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and moves[p].get(c) == q:
                    moves[p][c] = clone
                    p = link[p]
                link[q] = link[new] = clone
        last = new
    return moves


def learn(texts: dict[str, bytes]) -> Languages:
    """Automata of labelled text by language. Where one knows no way on, its
    table leads on from the start, with a mark that a phrase has ended."""
    classes = byte_classes(b"".join(texts.values()))
    names, tables, roots, base = sorted(texts), [], [], 0
    for name in names:
        moves = suffix_automaton(classes[np.frombuffer(texts[name], np.uint8)].tolist())
        table = np.zeros((len(moves), CLASSES), dtype=np.uint32)
        for state, ways in enumerate(moves):
            table[state, list(ways)] = list(ways.values())
        table[:, CLASSES - 1] = 0
        onward = np.where(table == 0, table[0] * CLASSES + base | _BREAK, table * CLASSES + base)
        roots.append(base)
        tables.append(onward.astype(np.uint32).ravel())
        base += onward.size
    costs = np.array([np.log2(len(texts[name]) + 2) for name in names])
    return Languages(names, costs, classes, np.array(roots, np.uint32), np.concatenate(tables))


def phrases(piece: Slice, known: Languages) -> np.ndarray:
    """Phrases that each text needs in each language (texts by languages)."""
    sizes = np.diff(piece.offsets)
    parts = -(-sizes // STRETCH)
    owner = np.repeat(np.arange(len(sizes)), parts)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)
    starts = piece.offsets[owner] + nth * STRETCH
    lengths = np.minimum(piece.offsets[owner + 1] - starts, STRETCH)
    order = np.argsort(-lengths, kind="stable")
    starts, owner, lengths = starts[order], owner[order], lengths[order]
    state = np.repeat(known.roots[:, None], len(starts), axis=1)
    counts = np.ones(state.shape, dtype=np.int64)
    classes = known.classes[piece.data]
    for at in range(int(lengths[0]) if len(lengths) else 0):
        n = int(np.searchsorted(-lengths, -at, side="left"))
        onward = known.table[state[:, :n] + classes[starts[:n] + at]]
        counts[:, :n] += onward >> np.uint32(31)
        state[:, :n] = onward & ~_BREAK
    found = np.zeros((len(sizes), len(known.names)))
    for k, row in enumerate(counts):
        found[:, k] = np.bincount(owner, weights=row, minlength=len(sizes))
    return found


def _predict(broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: Languages = broadcast.value
        for batch in batches:
            names: list[str] = []
            scores: list[float] = []
            for piece in slices(batch["_text"]):
                costs = phrases(piece, known) * known.costs
                letters = np.concatenate(([0], np.cumsum((LOWER[piece.data] >= 97) & (LOWER[piece.data] <= 122))))
                plain = letters[piece.offsets[1:]] > letters[piece.offsets[:-1]]
                for i, row in enumerate(costs):
                    own = piece.data[piece.offsets[i] : piece.offsets[i + 1]]
                    if not known.names or not (plain[i] or any(c.isalpha() for c in own.tobytes().decode())):
                        names.append("und")
                        scores.append(0.0)
                        continue
                    best = int(row.argmin())
                    second = np.delete(row, best).min() if len(row) > 1 else row[best]
                    names.append(known.names[best])
                    scores.append(float(second / (row[best] + second)))
            yield with_columns(batch, {"lang_pred": pa.array(names, pa.string()), "score": pa.array(scores, pa.float64())})
    return run


def labelled_sample(docs: DataFrame, text_col: str, lang_col: str, key: Column) -> dict[str, bytes]:
    """Up to SAMPLE_BYTES of text per language, of about SAMPLE_DOCS documents
    drawn by a hash of `key`."""
    usable = docs.filter(F.col(lang_col).isNotNull() & (F.length(text_col) > 0)).select(
        F.col(lang_col).alias("lang"), (F.pmod(F.xxhash64(key), F.lit(1 << 40)) / F.lit(1 << 40)).alias("draw"),
        F.col(text_col).alias("text"))
    counts = {r.lang: r.n for r in usable.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    share = F.lit(0.0)
    for lang, n in counts.items():
        share = F.when(F.col("lang") == lang, F.lit(SAMPLE_DOCS / n)).otherwise(share)
    rows = usable.filter(F.col("draw") < share).select("lang", "draw", F.substring("text", 1, SAMPLE_BYTES).alias("text"))
    texts: dict[str, list[str]] = {lang: [] for lang in counts}
    for r in sorted(rows.collect(), key=lambda r: (r.lang, r.draw, r.text)):
        texts[r.lang].append(r.text)
    # Every document gives the same length, so that no long one stands for a language.
    each = {lang: SAMPLE_BYTES // max(1, min(len(t), SAMPLE_DOCS // 2)) for lang, t in texts.items()}
    cut = {lang: " ".join(x[: each[lang]] for x in t).encode()[:SAMPLE_BYTES] for lang, t in texts.items()}
    return {lang: text for lang, text in cut.items() if text}


def identify_languages(docs: DataFrame, labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                       key_col: str = "doc_id") -> DataFrame:
    """Adds lang_pred and score (0 to 1) to every row of `docs`.

    Languages are learned from a bounded sample of `labelled`, which must have
    the same text column, `lang_col` and `key_col`.  Whole texts are parsed.
    NULL texts and texts without a letter are `und`, with score 0, as are all
    if nothing is labelled.  Columns of these names are replaced.
    """
    sample = labelled_sample(labelled, text_col, lang_col, F.col(key_col))
    known = learn(sample) if sample else Languages([], np.ones(0), np.zeros(256, np.uint32), np.zeros(0, np.uint32), np.zeros(1, np.uint32))
    given = docs.withColumn("_text", F.col(text_col))
    out = given.mapInArrow(_predict(docs.sparkSession.sparkContext.broadcast(known)),
                           with_fields(given.schema, lang_pred=T.StringType(), score=T.DoubleType()))
    return out.drop("_text")
