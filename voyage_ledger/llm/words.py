"""Words of many texts at once, as numpy arrays over Arrow string buffers.

Python tasks receive texts as Arrow record batches.  The helpers here find
all words of a slice of such a batch and hash them without creating a Python
object per word, so tokenising costs a few nanoseconds per byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import types as T

#: Texts are worked on in slices of about this many bytes, to bound memory.
SLICE_BYTES = 1 << 20
_MULT = 0x9E3779B97F4A7C15 | 1
_U = np.uint64


def byte_table(spaces: bytes) -> np.ndarray:
    """True for each byte that belongs to a word when `spaces` separate words."""
    table = np.ones(256, dtype=bool)
    table[list(spaces)] = False
    return table


#: Words are what stands between spaces and line breaks.
BETWEEN_SPACES = byte_table(b" \t\n\x0b\x0c\r")
#: Words are runs of digits, ASCII letters and all non-ASCII characters.
LETTERS_AND_DIGITS = byte_table(bytes(b for b in range(128) if not chr(b).isalnum()))
#: ASCII capitals to small letters, all else unchanged.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_BYTE_CODES = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64) * _U(2) + _U(1)
_LOWER_CODES = _BYTE_CODES[LOWER]
_powers: dict[str, np.ndarray] = {}


class Slice(NamedTuple):
    """Consecutive texts of a batch: their bytes, and where each begins (one
    entry more than texts); `first` is the row of the first one."""
    first: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words in order: hashes, the byte ranges in the slice, and for each text
    the number of its first word (one entry more than texts)."""
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cuts a string column into runs of whole texts of about `limit` bytes
    (a longer text is a run of its own). Null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, where, what = texts.buffers()
    offsets = np.frombuffer(where, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(what, dtype=np.uint8) if what is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield Slice(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2^64 and their inverses."""
    if not _powers or len(_powers["up"]) < n:
        size = max(n, SLICE_BYTES + 1)
        for name, base in (("up", _MULT), ("down", pow(_MULT, -1, 1 << 64))):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit result."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def hash_ranges(data: np.ndarray, starts: np.ndarray, stops: np.ndarray, fold: bool = True) -> np.ndarray:
    """A hash of each byte range; with `fold`, ASCII case does not count."""
    up, down = _power_tables(len(data) + 1)
    sums = np.empty(len(data) + 1, dtype=np.uint64)
    sums[0] = 0
    np.cumsum((_LOWER_CODES if fold else _BYTE_CODES)[data] * up[: len(data)], out=sums[1:])
    return mix((sums[stops] - sums[starts]) * down[starts])


def find_words(piece: Slice, table: np.ndarray = BETWEEN_SPACES, fold: bool = True) -> Words:
    """All words of a slice. Equal words have equal hashes; with `fold`, ASCII
    case does not count."""
    data, offsets = piece.data, piece.offsets
    if not len(data):
        none = np.zeros(0, dtype=np.int64)
        return Words(none.astype(np.uint64), none, none, np.zeros(len(offsets), dtype=np.int64))
    inside = table[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[edges] = inside[edges]
    last = offsets[1:][offsets[:-1] < offsets[1:]] - 1
    ends[last] = inside[last]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    hashes = hash_ranges(data, starts, stops, fold)
    return Words(hashes, starts, stops, np.searchsorted(starts, offsets))


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs of `size` consecutive words of each text, hashed and
    sorted, and for each text where its own begin. A text of fewer words has
    one shingle, the whole sequence; one without words has none."""
    h, first = words.hashes, words.first
    counts = np.diff(first)
    runs = h.copy()
    for k in range(1, size):
        runs[:-k] = mix(runs[:-k] * _U(_MULT) + h[k:]) if k < len(h) else runs[:-k]
    found, sizes = [], np.zeros(len(counts) + 1, dtype=np.int64)
    for i, n in enumerate(counts.tolist()):
        if not n:
            continue
        a = first[i]
        if n >= size:
            own = np.sort(runs[a : a + n - size + 1])
            own = own[np.concatenate(([True], own[1:] != own[:-1]))]
        else:
            whole = _U(n)
            with np.errstate(over="ignore"):
                for x in h[a : a + n]:
                    whole = mix(np.array([whole * _U(_MULT) + x]))[0]
            own = np.array([whole], dtype=np.uint64)
        found.append(own)
        sizes[i + 1] = len(own)
    return (np.concatenate(found) if found else np.zeros(0, np.uint64)), np.cumsum(sizes)


def ragged(values: np.ndarray, first: np.ndarray, kind: pa.DataType) -> pa.Array:
    """An Arrow list column from flat values and the start of each list."""
    return pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(values, type=kind))


def with_fields(schema: T.StructType, **fields: T.DataType) -> T.StructType:
    """`schema` with these fields at the end, in place of any of that name."""
    taken = {name.lower() for name in fields}
    kept = [f for f in schema.fields if f.name.lower() not in taken]
    return T.StructType(kept + [T.StructField(name, kind) for name, kind in fields.items()])


def with_columns(batch: pa.RecordBatch, columns: dict[str, pa.Array]) -> pa.RecordBatch:
    """`batch` with these columns at the end, in place of any of that name."""
    taken = {name.lower() for name in columns}
    kept = [i for i, name in enumerate(batch.schema.names) if name.lower() not in taken]
    return pa.RecordBatch.from_arrays(
        [batch.column(i) for i in kept] + list(columns.values()),
        names=[batch.schema.names[i] for i in kept] + list(columns))
