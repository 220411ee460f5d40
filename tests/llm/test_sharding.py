from collections import Counter, defaultdict

from voyage_ledger.llm.sharding import balanced_shards


def shards_of(spark, rows, **options):
    got = balanced_shards(spark.createDataFrame(rows, "doc_id long, text string"), **options).collect()
    assert len(got) == len(rows)
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    return got, slots


def test_counts_are_even_and_copies_stay_together(spark):
    """A third of the rows are one text, the rest single texts or small groups."""
    rows = [(i, "hot") for i in range(400)] + [(1000 + i, f"pair {i // 3}") for i in range(300)]
    rows += [(5000 + i, f"single {i}") for i in range(507)]
    got, slots = shards_of(spark, rows, shards=10)
    counts = [len(slots[k]) for k in range(10)]
    assert sum(counts) == 1207 and max(counts) - min(counts) <= 1
    texts, homes = dict(rows), defaultdict(set)
    for r in got:
        homes[texts[r.doc_id]].add(r.shard)
    parted = sum(len(s) > 1 for t, s in homes.items() if t.startswith("pair"))
    assert parted <= 10
    assert Counter(r.size for r in got)[19] == 400


def test_pairs_and_a_large_group_are_parted_at_boundaries_only(spark):
    """Where every text has a copy there is no free room to move into."""
    rows = [(i, f"pair {i // 2}") for i in range(2000)]
    for extra, fewest in (([], 0), ([(5000 + i, "hot") for i in range(1000)], 14)):
        texts, homes = dict(rows + extra), defaultdict(set)
        for r in shards_of(spark, rows + extra, shards=40)[0]:
            homes[texts[r.doc_id]].add(r.shard)
        assert sum(len(s) > 1 for s in homes.values()) < 40
        assert len(homes["hot"]) == fewest


def test_odd_rows(spark):
    got, slots = shards_of(spark, [(1, None), (1, None), (None, ""), (2, "é")])
    assert sorted((r.size, r.text_crc32) for r in got)[:3] == [(16, 0)] * 3 and len(slots) == 4
    shards_of(spark, [])
