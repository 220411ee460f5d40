"""Ranked lexical search, term at a time, with a limited set of accumulators.

Every task holds the postings of its own documents.  For each query it takes
the terms from the rarest on and adds what each is worth to the accumulators of
the documents that hold it.  Once all terms to come cannot lift a new document
to the k-th best partial score, no further accumulator is created, and the rest
of the terms only update those that exist, exactly.  So common terms, which
have the longest postings and the least weight, touch few documents.

The k best of every task are merged per query.  Weights need the whole
collection's statistics, which an earlier pass counts for the queries' terms
alone.  Queries are taken in blocks of bounded size, each sent to all tasks.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voyage_ledger.llm.words import LETTERS_AND_DIGITS, find_words, slices
from voyage_ledger.session import work_dir

#: Characters of query text that are searched for in one pass.
BLOCK_CHARS = 4_000_000
#: Length normalisation in hundredths, and the saturation of repeats (x 1000).
LENGTH_SHARE, SATURATION = 25, 12
_SCALE = 1_000_000_000


class Queries(NamedTuple):
    """The distinct terms of a block of queries, sorted, and for each query its
    key, the numbers of its terms and how often each is in it."""
    terms: np.ndarray
    keys: list[int]
    uses: list[tuple[np.ndarray, np.ndarray]]


class Statistics(NamedTuple):
    """Documents with a term, terms in all of them, and each query term's weight."""
    documents: int
    length: int
    weights: np.ndarray


def _term_hashes(text: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For runs of texts: the first one's row, all term hashes, and for each text
    where its own begin."""
    for piece in slices(text):
        found = find_words(piece, LETTERS_AND_DIGITS)
        yield piece.first, found.hashes, found.first


def _read_queries(rows: list) -> Queries:
    hashes, firsts = [np.zeros(0, np.uint64)], [0]
    for _, found, first in _term_hashes(pa.array([r["text"] for r in rows], pa.string())):
        firsts += (first[1:] + firsts[-1]).tolist()
        hashes.append(found)
    terms, numbers = np.unique(np.concatenate(hashes), return_inverse=True)
    uses = [np.unique(numbers[a:b], return_counts=True) for a, b in zip(firsts, firsts[1:])]
    return Queries(terms, [r["query"] for r in rows], uses)


def _known(hashes: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which hashes are query terms, and those terms' numbers."""
    if not len(terms):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
    where = np.flatnonzero(terms[at] == hashes)
    return where, at[where]


def _postings(text: pa.Array, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(term, row, times) of every query term in every text, by term and row,
    and each text's number of terms."""
    pairs, times, lengths = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], np.zeros(len(text), np.int64)
    for start, hashes, first in _term_hashes(text):
        lengths[start : start + len(first) - 1] = np.diff(first)
        where, term = _known(hashes, terms)
        row = np.searchsorted(first, where, side="right") - 1 + start
        found, count = np.unique(term * len(text) + row, return_counts=True)
        pairs.append(found)
        times.append(count)
    pair, count = np.concatenate(pairs), np.concatenate(times)
    order = np.argsort(pair, kind="stable")
    term, row = np.divmod(pair[order], max(len(text), 1))
    return term, row, count[order], lengths


def _collection(texts: DataFrame, terms: np.ndarray) -> Statistics:
    """Counts of the whole collection; what is gathered is one row per query term."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, documents, length = np.zeros(len(terms), np.int64), 0, 0
        for batch in batches:
            term, _, _, lengths = _postings(batch["text"], terms)
            holding += np.bincount(term, minlength=len(terms))
            documents += int((lengths > 0).sum())
            length += int(lengths.sum())
        seen = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([[-2, -1], seen]), pa.int64()),
             pa.array(np.concatenate([[documents, length], holding[seen]]), pa.int64())], names=["term", "n"])

    found = {r["term"]: r["n"] for r in texts.select("text").mapInArrow(run, "term long, n long")
             .groupBy("term").agg(F.sum("n").alias("n")).collect()}
    documents, length = found.get(-2, 0), found.get(-1, 0)
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * found.get(i, 0) + 1))) for i in range(len(terms))]
    return Statistics(documents, length, np.array(weights, dtype=np.int64))


def best_rows(parts: list[tuple[np.ndarray, np.ndarray]], rows: int, k: int, floor: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Rows that may be among the k best, and their exact scores.

    `parts` has for each term, the rarest first, the rows that hold it and what
    it adds to each.  Rows that score below `floor`, or below the k-th best, may
    be missing; rows that equal it are all there."""
    scores = np.zeros(rows, dtype=np.int64)
    bounds = np.array([worth.max(initial=0) for _, worth in parts] + [0], dtype=np.int64)
    rest = np.cumsum(bounds[::-1])[::-1]
    reached, creating = 0, True
    for i, (at, worth) in enumerate(parts):
        if creating and rest[i] < max(reached, floor):
            kth = floor
            if rest[i] >= floor and np.count_nonzero(scores) >= k:
                kth = int(np.partition(scores, rows - k)[rows - k])
            creating = rest[i] >= kth
        if not creating:
            alive = scores[at] > 0
            at, worth = at[alive], worth[alive]
        scores[at] += worth
        reached += int(bounds[i])
    found = np.flatnonzero(scores > 0)
    found = found[scores[found] >= floor]
    if len(found) > k:
        kth = np.partition(scores[found], len(found) - k)[len(found) - k]
        found = found[scores[found] >= kth]
    return found, scores[found]


def _search(queries: Queries, statistics: Statistics, k: int, id_type: pa.DataType):
    """Documents to the k best of each query in this task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple]] = [[] for _ in queries.keys]
        orders = [np.argsort(-statistics.weights[terms], kind="stable") for terms, _ in queries.uses]
        for batch in batches:
            term, row, times, lengths = _postings(batch["text"], queries.terms)
            size = 100 - LENGTH_SHARE + (LENGTH_SHARE * lengths * statistics.documents) // max(statistics.length, 1)
            worth = statistics.weights[term] * ((_SCALE * times) // (1000 * times + SATURATION * size[row]))
            first = np.searchsorted(term, np.arange(len(queries.terms) + 1))
            ids = batch["id"]
            place = np.empty(len(ids), np.int64)
            place[pc.sort_indices(ids, null_placement="at_end").to_numpy()] = np.arange(len(ids))
            for q, (terms, uses) in enumerate(queries.uses):
                parts = [(row[first[t] : first[t + 1]], worth[first[t] : first[t + 1]] * n)
                         for t, n in zip(terms[orders[q]].tolist(), uses[orders[q]].tolist())]
                floor = best[q][-1][0] if len(best[q]) == k else 0
                found, scores = best_rows([p for p in parts if len(p[0])], len(ids), k, floor)
                top = np.lexsort((place[found], -scores))[:k]
                best[q] += [(int(scores[i]), ids[int(found[i])].as_py()) for i in top]
                best[q] = sorted(best[q], key=lambda x: (-x[0], x[1] is None, x[1]))[:k]
        rows = [(key, doc, score) for key, own in zip(queries.keys, best) for score, doc in own]
        columns = list(zip(*rows)) or [[], [], []]
        yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], id_type),
                                          pa.array(columns[2], pa.int64())], names=["query", "id", "score"])
    return run


def _blocks(queries: DataFrame) -> Iterator[list]:
    """All queries in lists of bounded text, one at a time on the driver."""
    held, chars = [], 0
    for row in queries.toLocalIterator():
        if held and chars + len(row["text"]) > BLOCK_CHARS:
            yield held
            held, chars = [], 0
        held.append(row)
        chars += len(row["text"])
    if held:
        yield held


def search(docs: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text",
           query_id_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """(query id, rank, doc id, score) of the `k` best documents for each row of
    `queries`.

    Terms are runs of letters, digits and all non-ASCII characters; only ASCII
    case is ignored.  A term counts the more, the fewer documents hold it, the
    more often it occurs and the shorter the document is.  Equal scores rank by
    id, NULL ids last.  NULL and empty texts hold no terms: such documents are
    never found and such queries find nothing.  Repeated rows of `docs` rank one
    by one; rows of `queries` that repeat an id are queries of their own.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, f"search-{uuid.uuid4().hex}")
    # Stored, so that every use of a query's number means the same query.
    queries.select(F.monotonically_increasing_id().alias("query"), F.col(query_id_col).alias("item"),
                   F.coalesce(F.col(query_text_col), F.lit("")).alias("text")).write.parquet(f"{folder}/queries")
    asked = spark.read.parquet(f"{folder}/queries")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = docs.schema[id_col].dataType
    schema = T.StructType([T.StructField("query", T.LongType()), T.StructField("id", id_type),
                           T.StructField("score", T.LongType())])
    kind = texts.select("id").limit(0).toArrow().schema.field("id").type
    spark.createDataFrame([], schema).write.parquet(f"{folder}/found")
    for block in _blocks(asked.select("query", "text")):
        wanted = _read_queries(block)
        found = texts.mapInArrow(_search(wanted, _collection(texts, wanted.terms), k, kind), schema)
        found.write.mode("append").parquet(f"{folder}/found")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    ranked = spark.read.schema(schema).parquet(f"{folder}/found").withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.join(asked.select("query", "item"), "query").select(
        F.col("item").alias(query_id_col), "rank", F.col("id").alias(id_col), "score")
