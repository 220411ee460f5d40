"""Text probabilities by a Katz backoff model of word pairs.

The model counts every word and every pair of neighbouring words of the texts
that it learns from.  Small counts are discounted by Good-Turing estimates, and
what a word's followers lose goes to the words never seen after it, in
proportion to their own probability, with a weight that makes all followers add
up to exactly 1.  Words never seen at all share what single words lose.

Counts grow with the corpus, so no task ever holds them all.  Pairs are dealt by
their second word into buckets of bounded size.  A word that would fill much of a
bucket is dealt by the first word instead, and a pair that would do so by text;
there are few of both, so their counts are sent along.  A bucket then knows all
that its pairs need but the first word's totals.  The
logarithm of a probability is a sum, so the buckets' shares are added up per text
and the first words' shares come from a table partitioned by word.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voyage_ledger.llm.words import find_words, mix, ragged, slices
from voyage_ledger.session import free_unused, work_dir

#: Tokens in a bucket, and those that are counted at a time.
BUCKET_TOKENS = 1_000_000
COUNTED_TOKENS = 800_000
#: Passes over the texts.  Each deals its share of the buckets, so more of them
#: take less disk at a time and read the texts more often.
PASSES = 2
#: The largest count that is discounted.
DISCOUNTED = 5
#: Stand for the beginning and the end of a text among the hashed words.
BEGIN, END = np.uint64(0x0B5E55ED), np.uint64(0x0E4D)
_U = np.uint64


class Totals(NamedTuple):
    """Learned tokens, distinct ones and texts; discounts of the counts 1 to
    DISCOUNTED; what discounting takes from all words; the words that fill
    much of a bucket, sorted, with their counts; and such pairs, by hash."""
    tokens: int
    distinct: int
    texts: int
    discounts: np.ndarray
    freed: float
    frequent: np.ndarray
    frequent_counts: np.ndarray
    pairs: np.ndarray = np.zeros(0, np.uint64)
    pair_counts: np.ndarray = np.zeros(0, np.int64)

    def word_share(self, counts: np.ndarray) -> np.ndarray:
        """The probability of words by their counts; all unknown ones are one."""
        left = counts * self.discounts[np.minimum(counts, DISCOUNTED + 1)]
        return np.where(counts > 0, left, self.freed + 1) / (self.tokens + 1)


def good_turing(having: dict[int, int]) -> np.ndarray:
    """The share that each count keeps, from the number of things that `having`
    gives for a count: entry r for a count of r, the last one, 1, for all above
    DISCOUNTED.

    Katz's estimate; where counts are too few or too odd for it to lie between 0
    and 1, half a count is taken off each instead."""
    shares = np.ones(DISCOUNTED + 2)
    counts = np.arange(1, DISCOUNTED + 1)
    n = np.array([having.get(r, 0) for r in range(1, DISCOUNTED + 2)], dtype=float)
    if n.all():
        over = (DISCOUNTED + 1) * n[-1] / n[0]
        if over < 1:
            shares[1:-1] = ((counts + 1) * n[1:] / n[:-1] / counts - over) / (1 - over)
    if not ((shares[1:-1] > 0) & (shares[1:-1] < 1)).all():
        shares[1:-1] = (counts - 0.5) / counts
    return shares


def _tokens(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of texts as tokens: the first text's row; and each token, the one
    before it, and the number of its text."""
    held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    first = 0
    for piece in slices(batch["text"]):
        words = find_words(piece)
        sizes = np.diff(words.first) + 1
        token = np.insert(words.hashes, words.first[1:], END)
        before = np.concatenate([[BEGIN], token[:-1]])
        before[np.cumsum(sizes) - sizes] = BEGIN
        held.append((token, before, np.repeat(np.arange(len(sizes)) + piece.first - first, sizes)))
        end = piece.first + len(sizes)
        if end == len(batch) or sum(len(h[0]) for h in held) >= COUNTED_TOKENS:
            parts = [np.concatenate(x) for x in zip(*held)]
            held.clear()
            yield first, *parts
            first = end


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, token, _, _ in _tokens(batch):
            found, n = np.unique(token, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n, pa.int64())], names=["word", "n"])


def _pair_hash(word: np.ndarray, before: np.ndarray) -> np.ndarray:
    return mix(mix(word) + before)


def _count_pairs(totals: Totals):
    """Texts to the pairs of frequent words in them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, word, before, _ in _tokens(batch):
                both = _place(word, totals.frequent)[0] & (_place(before, totals.frequent)[0] | (before == BEGIN))
                word, before = word[both], before[both]
                pair, first, n = np.unique(_pair_hash(word, before), return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(pair.view(np.int64)), pa.array(word[first].view(np.int64)),
                     pa.array(before[first].view(np.int64)), pa.array(n, pa.int64())], names=["pair", "word", "before", "n"])
    return run


def _sorted_counts(rows: list, name: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of collected rows in order, with their counts."""
    found = np.array([r[name] for r in rows], dtype=np.int64).view(np.uint64)
    order = np.argsort(found)
    return found[order], np.array([r["n"] for r in rows], dtype=np.int64)[order]


def _totals(words: DataFrame, most: int) -> Totals:
    """Sums over the table of counted words; those with more than `most` are
    frequent."""
    small = [F.count_if(F.col("n") == r).alias(f"n{r}") for r in range(1, DISCOUNTED + 2)]
    end = int(END.view(np.int64))
    all_of = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count(F.lit(1)).alias("distinct"),
                       F.coalesce(F.sum(F.when(F.col("word") == end, F.col("n"))), F.lit(0)).alias("texts"), *small).first()
    having = {r: all_of[f"n{r}"] for r in range(1, DISCOUNTED + 2)}
    shares = good_turing(having)
    freed = sum((1 - shares[r]) * r * having[r] for r in range(1, DISCOUNTED + 1))
    # There are at most as many such words as parts of this size.
    frequent = words.filter(F.col("n") > most).collect()
    return Totals(all_of["tokens"], all_of["distinct"], all_of["texts"], shares, freed, *_sorted_counts(frequent, "word"))


def _place(values: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values are in the sorted list `known`, and their places there."""
    if not len(known):
        return np.zeros(len(values), bool), np.zeros(len(values), np.int64)
    at = np.minimum(np.searchsorted(known, values), len(known) - 1)
    return known[at] == values, at


def _deal_pairs(totals: Totals, buckets: int, turn: int):
    """Texts to one row per bucket of this pass with its distinct pairs, how often
    learned texts have each, and the texts that hold it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            learned, keys = batch["learned"].to_numpy(zero_copy_only=False).astype(bool), batch["key"].to_numpy()
            for start, word, before, text in _tokens(batch):
                by = np.where(_place(word, totals.frequent)[0], before, word)
                if len(totals.pairs):
                    filling = _place(_pair_hash(word, before), totals.pairs)[0]
                    by = np.where(filling, keys[start:][text].view(np.uint64), by)
                bucket = (mix(by) % _U(buckets)).astype(np.int64)
                due = bucket % PASSES == turn
                if not due.any():
                    continue
                word, before, text, bucket = word[due], before[due], text[due], bucket[due]
                order = np.lexsort((before, word, bucket))
                word, before, text, bucket = word[order], before[order], text[order], bucket[order]
                new_pair = np.concatenate(
                    [[True], (word[1:] != word[:-1]) | (before[1:] != before[:-1]) | (bucket[1:] != bucket[:-1])])
                new_text = np.flatnonzero(new_pair | np.concatenate([[True], text[1:] != text[:-1]]))
                pair = np.flatnonzero(new_pair)
                times = np.diff(np.append(new_text, len(word)))
                held = np.diff(np.searchsorted(new_text, np.append(pair, len(word))))
                n = np.add.reduceat(learned[start:][text].astype(np.int64), pair)
                there = np.unique(bucket)
                pairs_of = np.append(np.searchsorted(bucket[pair], there), len(pair))
                texts_of = np.append(np.searchsorted(bucket[new_text], there), len(new_text))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(there, pa.int64()), ragged(word[pair].view(np.int64), pairs_of, pa.int64()),
                     ragged(before[pair].view(np.int64), pairs_of, pa.int64()), ragged(n, pairs_of, pa.int32()),
                     ragged(held, pairs_of, pa.int32()),
                     ragged(keys[start:][text[new_text]], texts_of, pa.int64()), ragged(times, texts_of, pa.int32())],
                    names=["bucket", "word", "before", "n", "held", "text_key", "times"])
    return run


_PAIRS = ("bucket long, word array<long>, before array<long>, n array<int>, held array<int>, text_key array<long>, "
          "times array<int>")
_SMALL = [f"r{r}" for r in range(1, DISCOUNTED + 1)]
_SHARES = ("kind string, key long, text_key long, n long, known long, ends long, x double, base double, "
           + ", ".join(f"{r} long" for r in _SMALL))


def _weigh_pairs(totals: Totals):
    """A bucket to its share of every text's probability, of every first word's
    totals, and the pairs that no learned text has.

    How much a small count keeps is not known before all buckets are counted, so
    the numbers of such counts are returned in its place."""
    def by_key(keys: np.ndarray, counts: np.ndarray, weights: np.ndarray | None = None):
        """The distinct keys, a function that sums values by key, and the sums of
        `weights` for each of the small counts."""
        found, at = np.unique(keys, return_inverse=True)
        few = np.bincount(at * (DISCOUNTED + 2) + np.minimum(counts, DISCOUNTED + 1), weights, len(found) * (DISCOUNTED + 2))
        small = dict(zip(_SMALL, few.reshape(-1, DISCOUNTED + 2).T[1:-1]))
        return found, lambda values: np.bincount(at, values, len(found)), small

    def rows(kind: str, **columns: np.ndarray) -> pa.Table:
        size = len(next(iter(columns.values())))
        fields = [f.split() for f in _SHARES.split(", ")]
        return pa.table({name: pa.array(np.full(size, kind)) if name == "kind" else
                         pa.array(columns[name].astype(np.float64 if of == "double" else np.int64)) if name in columns else
                         pa.nulls(size, pa.float64() if of == "double" else pa.int64()) for name, of in fields})

    def run(table: pa.Table) -> pa.Table:
        word, before, n, held, key, times = (
            table[c].combine_chunks().flatten().to_numpy() for c in ("word", "before", "n", "held", "text_key", "times"))
        order = np.lexsort((before, word))
        new = np.concatenate([[True], (np.diff(word[order]) != 0) | (np.diff(before[order]) != 0)])
        first = np.flatnonzero(new)
        number = np.empty(len(word), np.int64)
        number[order] = np.cumsum(new) - 1
        word, before, n = word[order][first], before[order][first], np.add.reduceat(n[order].astype(np.int64), first)

        is_new = np.concatenate([[True], np.diff(word) != 0])
        alone = np.add.reduceat(n, np.flatnonzero(is_new))[np.cumsum(is_new) - 1]
        often, at = _place(word.view(np.uint64), totals.frequent)
        if often.any():
            alone = np.where(often, totals.frequent_counts[at], alone)
        filling, at = _place(_pair_hash(word.view(np.uint64), before.view(np.uint64)), totals.pairs)
        if filling.any():
            n = np.where(filling, totals.pair_counts[at], n)
        share = totals.word_share(alone)
        end = word.view(np.uint64) == END

        base = np.log10((alone + 0.1) / (totals.tokens + 0.1 * (totals.distinct + 1)))
        x = np.log10(np.where(n > 0, n, share)) - np.where(end, 0.0, np.log10(alone + 1.0))

        pair = np.repeat(number, held)
        unseen = n[pair] == 0
        texts, total, small = by_key(key, n[pair], times)
        seen = (n > 0) & ~filling
        firsts, total_of_first, small_of_first = by_key(before[seen], n[seen])
        having = np.arange(1, DISCOUNTED + 2)
        return pa.concat_tables([
            rows("text", text_key=texts, n=total(times), known=total(times * (alone > 0)[pair]), ends=total(times * end[pair]),
                 x=total(times * x[pair]), base=total(times * base[pair]), **small),
            rows("first", key=firsts, n=total_of_first(n[seen]), x=total_of_first(share[seen]), **small_of_first),
            rows("unseen", key=before[pair[unseen]], text_key=key[unseen], n=times[unseen]),
            rows("having", key=having, n=np.array([(n == r).sum() for r in having])),
        ])
    return run


def text_probabilities(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_tokens, n_known, train_tokens, base_score, score) for every row.

    Tokens are the words between white space, ASCII capitals made small, and one
    end.  The model learns from the rows for which `learn` is true (NULL: not);
    score is its log10 probability of the text, base_score that of a model of
    single words that adds 0.1 to every count; n_known counts the tokens that
    learned texts have.  A NULL text is an empty one, which has an end only.
    Repeated rows count each time and get a row each; ids may be NULL or repeated.
    Without rows to learn from, every token counts as the one unknown word.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, f"language-model-{uuid.uuid4().hex}")
    row_key = F.xxhash64(F.col(id_col), F.col(text_col))
    texts = docs.select(row_key.alias("key"), F.coalesce(learn, F.lit(False)).alias("learned"), F.col(text_col).alias("text"))
    texts.filter("learned").select("text").mapInArrow(_count_words, "word long, n long").groupBy("word").agg(
        F.sum("n").alias("n")).write.parquet(f"{folder}/words")
    totals = _totals(spark.read.parquet(f"{folder}/words"), BUCKET_TOKENS // 8)
    free_unused(spark)

    # First words' shares of the pairs that are dealt by text.
    filling = spark.createDataFrame([], "key long, n long, x double")
    if len(totals.frequent):
        pairs = texts.filter("learned").select("text").mapInArrow(
            _count_pairs(totals), "pair long, word long, before long, n long").groupBy("pair").agg(
            F.min("word").alias("word"), F.min("before").alias("before"), F.sum("n").alias("n")).filter(
            F.col("n") > BUCKET_TOKENS // 8).collect()
        if pairs:
            hashes, counts = _sorted_counts(pairs, "pair")
            totals = totals._replace(pairs=hashes, pair_counts=counts)
            at = _place(np.array([r["word"] for r in pairs], dtype=np.int64).view(np.uint64), totals.frequent)[1]
            shares_of = totals.word_share(totals.frequent_counts[at]).tolist()
            filling = spark.createDataFrame([(r["before"], r["n"], x) for r, x in zip(pairs, shares_of)], filling.schema)

    buckets = 1 + totals.tokens // BUCKET_TOKENS
    having: Counter[int] = Counter()
    passes = [f"{folder}/shares/turn={turn}" for turn in range(min(PASSES, buckets))]
    for turn, path in enumerate(passes):
        texts.mapInArrow(_deal_pairs(totals, buckets, turn), _PAIRS).groupBy("bucket").applyInArrow(
            _weigh_pairs(totals), _SHARES).write.partitionBy("kind").parquet(path)
        counted = spark.read.schema(_SHARES).parquet(path).filter("kind = 'having'").groupBy("key").agg(F.sum("n").alias("n"))
        having.update({r["key"]: r["n"] for r in counted.collect()})
        free_unused(spark)
    shares = spark.read.schema(_SHARES).parquet(f"{folder}/shares")
    keeps = good_turing(having)

    freed = sum((F.col(name) * float(r * (1 - keeps[r])) for r, name in enumerate(_SMALL, start=1)), F.lit(0.0))
    shares.filter("kind = 'first'").select("key", "n", "x", freed.alias("freed")).unionByName(
        filling.withColumn("freed", F.lit(0.0))).groupBy("key").agg(
        F.sum("n").alias("n"), F.sum("x").alias("followers"), F.sum("freed").alias("freed")).select(
        "key", "n", ((F.col("freed") + 1) / (F.col("n") + 1) / (1 - F.col("followers"))).alias("backoff"),
    ).write.parquet(f"{folder}/backoff")
    free_unused(spark)

    # In a text's sum, each first word's count is already taken off.
    turned = shares.filter("kind = 'unseen'").select("key", "text_key", F.col("n").alias("times")).join(
        spark.read.parquet(f"{folder}/backoff"), "key").select(
        "text_key", (F.col("times") * F.log10(F.col("backoff") * (F.col("n") + 1))).alias("x"))
    lost = sum((F.col(name) * float(np.log10(keeps[r])) for r, name in enumerate(_SMALL, start=1)), F.lit(0.0))
    parts = shares.filter("kind = 'text'").select("text_key", "n", "known", "ends", (F.col("x") + lost).alias("x"), "base")
    none = F.lit(0)
    sums = parts.unionByName(turned.select("text_key", *[none.cast("long").alias(c) for c in ("n", "known", "ends")], "x",
                                           none.cast("double").alias("base"))).groupBy("text_key").agg(
        *[F.sum(c).alias(c) for c in ("n", "known", "ends", "x", "base")])
    # Every repeat of a row has added the same to its sums, and has one end.
    ends = F.col("ends")
    return docs.select(F.col(id_col), row_key.alias("text_key")).join(sums, "text_key").select(
        id_col, (F.col("n") / ends).cast("long").alias("n_tokens"), (F.col("known") / ends).cast("long").alias("n_known"),
        F.lit(totals.tokens).cast("long").alias("train_tokens"), (F.col("base") / ends).alias("base_score"),
        (F.col("x") / ends - float(np.log10(totals.texts + 1))).alias("score"))
