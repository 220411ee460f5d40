"""Removal of documents that hold passages of a benchmark.

The training texts are cut into shards, each small enough for one task's
memory.  A shard gets a suffix array: all positions from which a benchmark
passage could start, in the order of the words that follow.  Every suffix of
every benchmark text is then looked up by binary search, one word deeper at a
time, which gives all places of its passages and the longest verbatim matches.
A document never spans two shards, so the results need no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voyage_ledger.llm.words import LETTERS_AND_DIGITS, find_words, slices, with_columns, with_fields

#: Words of a passage that counts as taken from the benchmark.
WINDOW = 13
#: Benchmark texts are looked up in blocks of about this many bytes.
BLOCK_BYTES = 32 << 20
#: A document is contaminated if at least one word in so many is in a passage.
ONE_WORD_IN = 20


class Passages(NamedTuple):
    """A block of benchmark texts: the known words, sorted; the texts as word
    numbers from 1, each followed by a 0; and for each different window where it
    first starts, its length and the items that have it."""
    known: np.ndarray
    text: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    items: np.ndarray


def read_passages(items: list[tuple[str | None, str]], window: int = WINDOW) -> Passages:
    """All windows of (id, text) items; a shorter text is one window."""
    texts = pa.array([text for _, text in items], pa.large_string())
    hashes, starts, lengths, owners, at = [], [], [], [], 0
    for piece in slices(texts):
        words = find_words(piece, LETTERS_AND_DIGITS)
        for i in range(len(words.first) - 1):
            own = words.hashes[words.first[i] : words.first[i + 1]]
            for k in range(max(len(own) - window + 1, min(len(own), 1))):
                starts.append(at + k)
                lengths.append(min(window, len(own)))
                owners.append(items[piece.first + i][0])
            hashes += [own, np.zeros(1, dtype=np.uint64)]
            at += len(own) + 1
    flat = np.concatenate(hashes) if hashes else np.zeros(0, dtype=np.uint64)
    known = np.unique(flat[flat != 0])
    text = np.where(flat != 0, np.searchsorted(known, flat) + 1, 0)
    text = text.astype(np.int64)
    having: dict[bytes, tuple[int, int, set[str]]] = {}
    for start, length, owner in zip(starts, lengths, owners, strict=True):
        found = having.setdefault(text[start : start + length].tobytes(), (start, length, set()))
        if owner is not None:
            found[2].add(owner)
    # Windows with the same items share one set, which is added to a document once.
    shared: dict[frozenset[str], frozenset[str]] = {}
    items_of = np.empty(len(having), dtype=object)
    for i, (_, _, owners_of) in enumerate(having.values()):
        items_of[i] = shared.setdefault(frozenset(owners_of), frozenset(owners_of))
    return Passages(known, text, np.array([h[0] for h in having.values()], np.int64),
                    np.array([h[1] for h in having.values()], np.int64), items_of)


def number_words(hashes: np.ndarray, known: np.ndarray) -> np.ndarray:
    """1 and up for known words, 0 for all others."""
    out = np.zeros(len(hashes), dtype=np.int64)
    if len(known) and len(hashes):
        # Most unknown words are ruled out by a small table of 20-bit prefixes.
        table = np.zeros(1 << 20, dtype=bool)
        table[(known >> np.uint64(44)).astype(np.int64)] = True
        maybe = np.flatnonzero(table[(hashes >> np.uint64(44)).astype(np.int64)])
        at = np.minimum(np.searchsorted(known, hashes[maybe]), len(known) - 1)
        out[maybe] = np.where(known[at] == hashes[maybe], at + 1, 0)
    return out


def suffix_array(text: np.ndarray, places: np.ndarray, depth: int) -> np.ndarray:
    """`places` in the order of the numbers from there on, looking at `depth`
    of them at least; 0 ends a suffix. Ranks double in reach with each sort.
    The numbers may be far larger than the text is long."""
    rank = np.concatenate((text, np.zeros(depth + 1, np.int64)))
    reach = 1
    while reach < depth:
        ahead = np.concatenate((rank[reach:], np.zeros(reach, np.int64)))
        live = np.flatnonzero(rank)
        pair = rank[live] * (rank.max() + 1) + ahead[live]
        _, again = np.unique(pair, return_inverse=True)
        rank[live] = again + 1
        # A suffix that has ended keeps its place: what follows it is 0.
        reach *= 2
    return places[np.argsort(rank[places], kind="stable")]


def _bound(text: np.ndarray, order: np.ndarray, low: np.ndarray, high: np.ndarray, depth: int, word: np.ndarray,
           after: bool) -> np.ndarray:
    """For each range of `order`, where the suffixes with `word` at `depth`
    begin, or end."""
    low, high = low.copy(), high.copy()
    while (open_ := low < high).any():
        middle = (low + high) // 2
        seen = text[np.minimum(order[np.minimum(middle, len(order) - 1)] + depth, len(text) - 1)]
        right = open_ & ((seen <= word) if after else (seen < word))
        low = np.where(right, middle + 1, low)
        high = np.where(open_ & ~right, middle, high)
    return low


def look_up(text: np.ndarray, order: np.ndarray, passages: Passages) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All places of all windows: (window number, place), and for each place
    the words of the longest match that starts there."""
    n = len(passages.starts)
    low, high = np.zeros(n, np.int64), np.full(n, len(order), np.int64)
    live = np.arange(n)
    longest = np.zeros(len(text), np.int64)
    windows, places, depth = [], [], 0
    while len(live):
        word = passages.text[passages.starts[live] + depth]
        live, word = live[word > 0], word[word > 0]
        if not len(live):
            break
        a = _bound(text, order, low[live], high[live], depth, word, False)
        b = _bound(text, order, low[live], high[live], depth, word, True)
        live, a, b = live[a < b], a[a < b], b[a < b]
        low[live], high[live] = a, b
        depth += 1
        for w, x, y in zip(live.tolist(), a.tolist(), b.tolist(), strict=True):
            if depth >= passages.lengths[w]:
                longest[order[x:y]] = depth
            if depth == passages.lengths[w]:
                windows.append(np.full(y - x, w))
                places.append(order[x:y])
    join = lambda parts: np.concatenate(parts) if parts else np.zeros(0, np.int64)
    return join(windows), join(places), longest


def _search(passages: Passages, text_col: str):
    """Adds, or adds to, the columns _n_words, _hit_words, _items and _longest."""
    least = int(passages.lengths.min()) if len(passages.lengths) else 0
    gaps = np.flatnonzero(np.concatenate(([True], passages.text == 0, [True])))
    depth = int(np.diff(gaps).max()) if least else 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            counts, starts, docs, kept_words, total = np.zeros(n, np.int64), [], [], [], 0
            for piece in slices(batch[text_col]):
                words = find_words(piece, LETTERS_AND_DIGITS)
                own = np.diff(words.first)
                counts[piece.first : piece.first + len(own)] = own
                if not least:
                    continue
                numbers = number_words(words.hashes, passages.known)
                # Stretches of known words inside a document, long enough for a window.
                edge = np.zeros(len(numbers) + 1, dtype=bool)
                edge[words.first] = True
                known = numbers > 0
                begins = np.flatnonzero(known & np.concatenate(([True], ~known[:-1]))[: len(known)] | known & edge[:-1])
                ends = np.flatnonzero(known & np.concatenate((~known[1:], [True]))[: len(known)] | known & edge[1:]) + 1
                long = ends - begins >= least
                for a, b in zip(begins[long].tolist(), ends[long].tolist(), strict=True):
                    doc = int(np.searchsorted(words.first, a, side="right")) - 1
                    kept_words += [numbers[a:b], np.zeros(1, np.int64)]
                    starts.append((total, a - words.first[doc]))
                    docs.append(piece.first + doc)
                    total += b - a + 1
            hit = [set(x) for x in batch["_hit_words"].to_pylist()]
            items = [set(x) for x in batch["_items"].to_pylist()]
            longest = np.array(batch["_longest"].to_pylist(), dtype=np.int64)
            added: list[set[int]] = [set() for _ in range(n)]
            if total:
                text = np.concatenate(kept_words)
                where = np.array(starts, dtype=np.int64)
                order = suffix_array(text, np.flatnonzero(text), depth)
                windows, places, reach = look_up(text, order, passages)
                stretch = np.searchsorted(where[:, 0], places, side="right") - 1
                for w, place, s in zip(windows.tolist(), places.tolist(), stretch.tolist(), strict=True):
                    doc, first = docs[s], int(place - where[s, 0] + where[s, 1])
                    hit[doc].update(range(first, first + int(passages.lengths[w])))
                    if id(passages.items[w]) not in added[doc]:
                        added[doc].add(id(passages.items[w]))
                        items[doc] |= passages.items[w]
                    longest[doc] = max(longest[doc], reach[place])
            yield with_columns(batch, {
                "_n_words": pa.array(counts), "_hit_words": pa.array([sorted(x) for x in hit], pa.list_(pa.int64())),
                "_items": pa.array([sorted(x) for x in items], pa.list_(pa.string())), "_longest": pa.array(longest)})
    return run


def find_contamination(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_id: str = "item_id",
                       item_text: str = "text", window: int = WINDOW) -> DataFrame:
    """Adds n_words, n_hit, items, longest_match and contaminated to `docs`.

    Words are runs of letters, digits and non-ASCII characters, without regard
    to ASCII case.  A benchmark text counts by its windows of `window` words (a
    shorter one is a single window); n_hit counts the document's words inside
    any of them, items lists the ids (as text, sorted) of the texts they come
    from, and longest_match is the longest verbatim match in words.  A document
    is contaminated if one word in ONE_WORD_IN is hit.  NULL and empty texts,
    in either table, match nothing; a benchmark text without an id counts like
    any other but isn't listed.  Columns with these names are replaced.
    """
    made = ("n_words", "n_hit", "items", "longest_match", "contaminated")
    base = docs.select(*[c for c in docs.columns if c.lower() not in made])
    asked = benchmark.select(F.col(item_id).cast("string").alias("item"), F.col(item_text).alias("text")).filter(
        F.col("text").isNotNull())
    size = asked.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = 1 + size // BLOCK_BYTES
    # A text that is among the columns is not sent to the Python tasks twice.
    sent = text_col if base.columns.count(text_col) == 1 else "_text"
    out = base.withColumns(({} if sent == text_col else {sent: F.col(text_col)}) | {
        "_n_words": F.lit(0).cast("long"), "_hit_words": F.array().cast("array<long>"),
        "_items": F.array().cast("array<string>"), "_longest": F.lit(0).cast("long")})
    schema = with_fields(out.schema, _n_words=T.LongType(), _hit_words=T.ArrayType(T.LongType()),
                         _items=T.ArrayType(T.StringType()), _longest=T.LongType())
    for k in range(blocks):
        block = asked.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == k).collect()
        out = out.mapInArrow(_search(read_passages([(r.item, r.text) for r in block], window), sent), schema)
    hits = F.size("_hit_words").cast("long")
    return out.select(
        *[F.col(c) for c in base.columns], F.col("_n_words").alias("n_words"), hits.alias("n_hit"),
        F.col("_items").alias("items"), F.col("_longest").alias("longest_match"),
        ((hits > 0) & (ONE_WORD_IN * hits >= F.col("_n_words"))).alias("contaminated"))
