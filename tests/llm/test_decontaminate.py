import random
import re
import time

from pyspark.sql import functions as F

from voyage_ledger.llm.decontaminate import find_contamination


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, window=13):
    out = {}
    for doc, text in docs:
        words, hit, found = words_of(text), set(), set()
        for item, passage in items:
            other = words_of(passage)
            size = min(window, len(other))
            for k in range(len(other) - size + 1) if size else []:
                for i in range(len(words) - size + 1):
                    if words[i : i + size] == other[k : k + size]:
                        hit.update(range(i, i + size))
                        found |= {str(item)} - {"None"}
        out[doc] = (len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words))
    return out


def check(spark, docs, items):
    got = find_contamination(spark.createDataFrame(docs, "doc_id long, text string"),
                             spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.items, r.contaminated) for r in got} == brute_force(docs, items)
    return {r.doc_id: r for r in got}


def test_passages_equal_brute_force(spark):
    """Texts over few words, so that passages repeat, overlap and touch."""
    pick = random.Random(3)
    say = lambda n: " ".join(pick.choice(["the", "of", "Zwölf", "7", "a-b"]) for _ in range(n))
    items = [(i, say(n)) for i, n in enumerate([40, 13, 14, 20, 5, 0])] + [(90, None), (91, "one")]
    docs = [(i, say(60)) for i in range(20)]
    docs += [(100 + i, f"x {items[i % 4][1]} y. {say(5)}") for i in range(8)] + [(200, None), (201, ""), (202, "... !")]
    docs += [(203, items[0][1].replace("o", "O").replace(" ", ",\n")), (204, "One"), (205, items[1][1] + " q" * 400)]
    got = check(spark, docs, items)
    assert got[203].longest_match == len(words_of(items[0][1]))


def test_common_words_alone_are_no_match(spark):
    items = [(i, " ".join(f"w{i}x{k}" for k in range(30))) for i in range(3)]
    docs = [(1, " ".join(items[0][1].split()[:12])), (2, " ".join(items[0][1].split()[4:17])), (3, "w0x0 " * 50)]
    got = check(spark, docs, items)
    assert [got[d].n_hit for d in (1, 2, 3)] == [0, 13, 0]


def test_few_texts_against_a_large_vocabulary(spark):
    """Passages are found in a handful of texts, though the benchmark has thousands of words."""
    pick = random.Random(5)
    items = [(i, " ".join(f"w{pick.randrange(6000)}" for _ in range(30))) for i in range(300)]
    docs = [(i, " . ".join(pick.choice(items)[1] for _ in range(4))) for i in range(12)]
    got = check(spark, docs, items)
    assert all(r.n_hit == 120 for r in got.values())


def test_passages_without_an_id_count(spark):
    passage = " ".join(f"n{k}" for k in range(20))
    got = check(spark, [(1, passage), (2, "another text")], [(None, passage), (3, "n1 n2 n3")])
    assert got[1].contaminated and got[1].items == ["3"] and got[1].n_hit == 20


def test_empty_tables_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "a b", 9)], "doc_id long, text string, n_words int")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [r.asDict() for r in find_contamination(docs, none).collect()] == [
        {"doc_id": 1, "text": "a b", "n_words": 2, "n_hit": 0, "items": [], "longest_match": 0, "contaminated": False}]
    assert find_contamination(docs.limit(0), none).count() == 0


def test_thousands_of_texts_with_one_opening(spark):
    """Documents and benchmark texts that all begin alike; made up for the test."""
    opening = " ".join(f"o{i}" for i in range(30))
    items = spark.createDataFrame([(f"i{n:04}", f"{opening} item {n}") for n in range(3000)], "item_id string, text string")
    docs = spark.createDataFrame([(n, f"{opening} document {n}") for n in range(3000)], "doc_id long, text string")
    began = time.monotonic()
    got = find_contamination(docs, items).select("n_hit", F.size("items")).distinct().collect()
    assert [tuple(r) for r in got] == [(30, 3000)] and time.monotonic() - began < 60


def test_texts_are_sent_to_python_tasks_once(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    items = spark.createDataFrame([("x", "a b c")], "item_id string, text string")
    found = find_contamination(docs, items)
    assert "_text" not in found._jdf.queryExecution().analyzed().toString()
    assert [r.n_hit for r in found.collect()] == [3]
