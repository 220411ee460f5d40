import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from voyage_ledger.llm import language_model
from voyage_ledger.llm.language_model import good_turing, text_probabilities

SCHEMA = "doc_id long, text string, n int, score string"


class PlainModel:
    """The same model over plain dictionaries, token by token."""

    def __init__(self, texts):
        sequences = [self.tokens(t) for t in texts]
        self.single = Counter(w for s in sequences for w in s)
        self.pairs = Counter(p for s in sequences for p in zip(["<begin>", *s], s))
        self.first = Counter()
        for (before, _), n in self.pairs.items():
            self.first[before] += n
        self.keep_single = good_turing(Counter(self.single.values()))
        self.keep_pair = good_turing(Counter(self.pairs.values()))
        self.total = self.single.total()

    @staticmethod
    def tokens(text):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x20\x09-\x0D]+", lower) + ["<end>"]

    def word(self, word):
        n = self.single[word]
        if n:
            return self.keep_single[min(n, 6)] * n / (self.total + 1)
        return 1 - math.fsum(self.word(w) for w in self.single)

    def follows(self, before, word):
        if not self.first[before]:
            return self.word(word)
        n = self.pairs[before, word]
        if n:
            return self.keep_pair[min(n, 6)] * n / (self.first[before] + 1)
        seen = [w for b, w in self.pairs if b == before]
        left = 1 - math.fsum(self.follows(before, w) for w in seen)
        return left / (1 - math.fsum(self.word(w) for w in seen)) * self.word(word)

    def score(self, text):
        found = self.tokens(text)
        return sum(math.log10(self.follows(b, w)) for b, w in zip(["<begin>", *found], found))

    def base(self, text):
        return sum(math.log10((self.single[w] + 0.1) / (self.total + 0.1 * (len(self.single) + 1))) for w in self.tokens(text))


def made_up_rows():
    """Texts of words with uneven frequencies, repeated rows and odd texts; made
    up for the test."""
    pick = random.Random(8)
    rows = [(i, " ".join(f"W{int(pick.paretovariate(0.9))}" for _ in range(pick.choice([1, 6, 40])))) for i in range(70)]
    rows += [(80, None), (81, ""), (82, " \n"), (83, "é É w1"), (None, "w1 w2"), (5, rows[5][1]), (5, rows[5][1]), (5, "w1")]
    return [(*r, 3, "x") for r in rows]


@pytest.mark.parametrize("bucket_tokens", [4_000_000, 60])
def test_scores_equal_a_plain_model(spark, monkeypatch, bucket_tokens):
    """Also where buckets are so small that frequent words are dealt apart."""
    monkeypatch.setattr(language_model, "BUCKET_TOKENS", bucket_tokens)
    rows = made_up_rows()
    learned = [r[1] for r in rows if r[0] is not None and r[0] % 3]
    plain = PlainModel(learned)
    got = text_probabilities(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("doc_id") % 3 != 0).collect()
    expected = sorted((-1 if r[0] is None else r[0], len(plain.tokens(r[1])), sum(w in plain.single for w in plain.tokens(r[1])),
                       plain.base(r[1]), plain.score(r[1])) for r in rows)
    found = sorted((-1 if r.doc_id is None else r.doc_id, r.n_tokens, r.n_known, r.base_score, r.score) for r in got)
    assert [f[:3] for f in found] == [e[:3] for e in expected]
    assert [f[3:] for f in found] == [pytest.approx(e[3:], rel=1e-9) for e in expected]
    assert {r.train_tokens for r in got} == {plain.total}


def test_followers_add_up_to_one():
    plain = PlainModel([r[1] for r in made_up_rows()])
    for before in ["<begin>", "w1", "w2", "never seen"]:
        assert math.fsum(plain.follows(before, w) for w in [*plain.single, "an unknown word"]) == pytest.approx(1, abs=1e-12)


def test_nothing_to_learn_from_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b", 1, ""), (2, None, 1, "")], SCHEMA)
    assert {(r.doc_id, r.n_known, r.score) for r in text_probabilities(docs, F.lit(False)).collect()} == {(1, 0, 0.0), (2, 0, 0.0)}
    assert text_probabilities(docs.limit(0), F.lit(True)).count() == 0


def test_pairs_predict_held_out_texts_better_than_single_words(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").filter(F.length("text") > 200)
    scored = text_probabilities(docs, F.col("doc_id") % 10 != 0).filter("doc_id % 10 = 0")
    row = scored.agg(F.sum("score").alias("score"), F.sum("base_score").alias("base")).first()
    assert row.score > row.base
