import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from voyage_ledger.llm import ranked_search
from voyage_ledger.llm.ranked_search import best_rows, search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, queries, k):
    """Every document scored for every query."""
    held = [(doc, Counter(terms(text))) for doc, text in docs]
    n_docs, length = sum(1 for _, c in held if c), sum(c.total() for _, c in held)
    out = []
    for item, text in queries:
        scored = []
        for doc, counts in held:
            m = 75 + (25 * counts.total() * n_docs) // length if length else 75
            score = 0
            for term in terms(text):
                df = sum(1 for _, c in held if c[term])
                if counts[term]:
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
                    score += weight * ((1_000_000_000 * counts[term]) // (1000 * counts[term] + 12 * m))
            if score > 0:
                scored.append((-score, doc is None, doc or 0))
        out += [(item, rank, None if none else doc, -score)
                for rank, (score, none, doc) in enumerate(sorted(scored)[:k], start=1)]
    return sorted(out, key=repr)


def made_up_texts(count, seed):
    """Texts of words with very uneven frequencies; made up for the test."""
    pick = random.Random(seed)
    return [" ".join(f"W{int(pick.paretovariate(0.6))}" for _ in range(pick.choice([0, 1, 5, 30, 90]))) for _ in range(count)]


@pytest.mark.parametrize("block_chars", [4_000_000, 150])
def test_results_equal_brute_force(spark, monkeypatch, block_chars):
    monkeypatch.setattr(ranked_search, "BLOCK_CHARS", block_chars)
    docs = list(enumerate(made_up_texts(300, 1))) + [
        (None, "w1 w2 w9"), (None, None), (7, "w1 w2 w9"), (7, "w1 w2 w9"), (500, "é W1 É-w2"), (501, "x" * 50_000)]
    queries = [(f"q{i}", text) for i, text in enumerate(made_up_texts(12, 2))] + [
        ("q1", "w1 é"), (None, "w2 w2 w3"), ("none", None), ("unknown", "zzz")]
    got = search(spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
                 spark.createDataFrame(queries, "item_id string, text string"), k=5)
    assert sorted((tuple(r) for r in got.collect()), key=repr) == brute_force(docs, queries, 5)


def test_table_equals_brute_force(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    items = spark.read.parquet(f"{data_dir}/sf0.001/benchmark.parquet").orderBy("item_id").limit(8)
    expected = brute_force([(r.doc_id, r.text) for r in docs.collect()], [(r.item_id, r.text) for r in items.collect()], 20)
    assert sorted((tuple(r) for r in search(docs, items).collect()), key=repr) == expected


def test_common_terms_create_no_accumulators():
    """Two rows hold the rare term; the common one is too light to add others."""
    every = np.arange(1000)
    rows, scores = best_rows([(np.array([3, 8]), np.array([900, 900])), (every, every % 7 + 1)], 1000, 2)
    assert dict(zip(rows.tolist(), scores.tolist())) == {3: 904, 8: 902}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([("a", "w1")], "item_id string, text string")
    assert search(docs, items).count() == 0 and search(docs, items.limit(0)).count() == 0
