import random
import re

import pytest

from voyage_ledger.llm.near_dedup import _in_pairs_of_blocks, near_duplicate_groups

SCHEMA = "doc_id long, text string"


def brute_force(rows, size, percent=80):
    """Components over all pairs of texts, by plain sets."""
    sets = {}
    for doc, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        short = {tuple(words)} if words else set()
        sets[doc] = {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} or short
    leader = {doc: doc for doc in sets}
    docs = sorted(sets)
    changed = True
    while changed:
        changed = False
        for a in docs:
            for b in docs:
                x, y = sets[a], sets[b]
                if x and y and leader[a] < leader[b] and 100 * len(x & y) >= percent * len(x | y):
                    leader[b], changed = leader[a], True
    return {doc: (len(sets[doc]), leader[doc]) for doc in docs}


def made_up_rows():
    """Copies, chains of small edits, short and odd texts; made up for the test."""
    pick = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    rows = []
    for group in range(12):
        text = [pick.choice(vocabulary) for _ in range(pick.choice([3, 9, 60, 200]))]
        for _ in range(pick.choice([1, 4, 9])):
            rows.append(" ".join(text))
            text = list(text)
            for _ in range(max(1, len(text) // 50)):
                text[pick.randrange(len(text))] = pick.choice(vocabulary)
    rows += [None, "", " \n\t", "one", "ONE", "One two", "one\ntwo", "é", "É", "x " * 5000]
    return list(enumerate(rows, start=10))


@pytest.mark.parametrize("size", [2, 5])
def test_groups_equal_brute_force(spark, size):
    rows = made_up_rows()
    got = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA), shingle_words=size).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_force(rows, size)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got) and len(got) == len(rows)


def test_table_equals_brute_force(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs, shingle_words=2).collect()}
    assert got == brute_force([(r.doc_id, r.text) for r in docs.collect()], 2)


def test_copies_of_a_common_original_meet_through_it(spark):
    """Pairwise too different, yet each close to the original."""
    pick = random.Random(1)
    original = [f"a{i}" for i in range(100)]
    rows = [(1000, " ".join(original))]
    for i in range(60):
        copy = list(original)
        for k in pick.sample(range(100), 5):
            copy[k] = f"b{i}x{k}"
        rows.append((i, " ".join(copy)))
    got = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA), shingle_words=2).collect()
    assert {r.component_id for r in got} == {0}


def test_large_group_of_distant_copies_stays_apart(spark):
    """Thousands of texts that share bands, but are not similar enough, and two
    true copies among them."""
    pick = random.Random(2)
    original = [f"a{i}" for i in range(120)]
    rows = []
    for i in range(2500):
        copy = list(original)
        for k in pick.sample(range(120), 12):
            copy[k] = f"b{i}x{k}"
        rows.append((i, " ".join(copy)))
    rows += [(3000, rows[0][1] + " more"), (3001, rows[1][1] + " more")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(8)
    got = {r.doc_id: r.component_id for r in near_duplicate_groups(docs, shingle_words=2).collect()}
    assert got == {i: i for i in range(2500)} | {3000: 0, 3001: 1}


@pytest.mark.parametrize("rows_in_a_block", [3, 10_000])
def test_blocks_bring_every_pair_of_components_together(spark, rows_in_a_block):
    """Every two rows of a cluster with different components meet once or more."""
    pick = random.Random(4)
    rows = [(n, min(pick.randrange(9), 4) * 100, n % 2, 5) for n in range(60)]
    sent = _in_pairs_of_blocks(spark.createDataFrame(rows, "node long, component long, cluster long, n_shingles long"),
                               rows_in_a_block).collect()
    tasks = {}
    for r in sent:
        tasks.setdefault((r.cluster, r.one, r.two), []).append(r.node)
    met = {(a, b) for nodes in tasks.values() for a in nodes for b in nodes}
    assert all((a[0], b[0]) in met for a in rows for b in rows if a[2] == b[2] and a[1] != b[1])


def test_repeated_and_null_ids_and_empty_table(spark):
    rows = [(1, "a b c"), (1, "a b c"), (None, "a b c"), (None, None), (2, "z")]
    got = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA), shingle_words=2).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (0, 1), (1, 1), (1, 1), (2, 2)]
    assert near_duplicate_groups(spark.createDataFrame([], SCHEMA)).count() == 0
