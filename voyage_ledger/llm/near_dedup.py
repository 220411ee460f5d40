"""Near-duplicate groups by SuperMinHash signatures.

A text is the set of its word shingles.  Each shingle visits the slots of the
signature in an order of its own, and the value it offers to a slot is its
rank in that order plus a random fraction (Ertl, "SuperMinHash", 2017).  Two
texts agree in a slot with a probability equal to the Jaccard similarity of
their sets, with less variance than independent hash functions have, and a
text is done as soon as every slot holds a value of a lower rank than the
next.  The orders are affine permutations modulo a prime, so none is stored.

Texts with equal sets form one class and are compared once.  Classes that
agree in a band of slots meet in a bucket; each is paired with the member
that has most company over all buckets, so a large group of copies costs one
pair per member.  Pairs whose signatures agree in too few slots are dropped
before any text is moved; the others are confirmed on the full sets, joined by
union-find inside the tasks and by component contraction across them.

Members of a bucket that are still apart are compared by signature alone,
block by block, and only those with a promising partner by their texts.  So no
link between bucket members is missed, and a large group of texts that resemble
each other, but not enough, never has its texts moved.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voyage_ledger.llm.sized_join import keep_matching, small_or_shuffled
from voyage_ledger.llm.words import find_words, mix, ragged, shingle_sets, slices
from voyage_ledger.operators.graph import component_labels
from voyage_ledger.session import ensure_checkpoint_dir

#: Slots of a signature (a prime) and slots per band.  Two sets of similarity
#: 0.8 share no band with a probability of about 1e-7.
SLOTS = 211
BAND = 5
#: Size of the blocks in which what the hubs leave apart is compared: rows by
#: signature, then rows and shingles by text.
SKETCH_ROWS = 4096
BLOCK_SHINGLES, BLOCK_ROWS = 1_000_000, 1500
#: Sets of fewer shingles fill the slots less evenly, so more may disagree.
FEW_SHINGLES = 16
_U = np.uint64


def signatures(sets: np.ndarray, first: np.ndarray) -> np.ndarray:
    """SuperMinHash signatures of hashed sets, one row of SLOTS values each.
    Empty sets keep the largest value in every slot."""
    n = len(first) - 1
    out = np.full(n * SLOTS, np.iinfo(np.uint32).max, dtype=np.uint32)
    owner = np.repeat(np.arange(n), np.diff(first))
    slot = (sets % _U(SLOTS)).astype(np.int64)
    step = ((sets >> _U(20)) % _U(SLOTS - 1)).astype(np.int64) + 1
    seeds = sets
    for rank in range(SLOTS):
        fraction = (mix(seeds + _U(rank)) >> _U(40)).astype(np.uint32)
        np.minimum.at(out, owner * SLOTS + slot, fraction | np.uint32(rank << 24))
        open_rows = out.reshape(n, SLOTS).max(axis=1) >= np.uint32((rank + 1) << 24) if rank < SLOTS - 1 else None
        if open_rows is None:
            break
        going = open_rows[owner]
        if not going.any():
            break
        if not going.all():
            owner, slot, step, seeds = owner[going], slot[going], step[going], seeds[going]
        slot = slot + step
        slot[slot >= SLOTS] -= SLOTS
    return out.reshape(n, SLOTS)


def _bands(table: np.ndarray) -> np.ndarray:
    """One hash per band, told apart by the band's number."""
    count = SLOTS // BAND
    cut = table[:, : count * BAND].astype(np.uint64).reshape(len(table), count, BAND)
    keys = np.broadcast_to(np.arange(count, dtype=np.uint64), cut.shape[:2])
    for k in range(BAND):
        keys = mix(keys * _U(0x9E3779B97F4A7C15) + cut[:, :, k])
    return keys


def _describe(size: int):
    """Texts to signature rows; `key` and `text` in, no text out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch["text"]):
                sets, first = shingle_sets(find_words(piece), size)
                n, counts = len(first) - 1, np.diff(first)
                table = signatures(sets, first)
                ends = np.concatenate(([_U(0)], np.cumsum(mix(sets))))
                other = np.concatenate(([_U(0)], np.cumsum(mix(sets ^ _U(0x5DEECE66D)))))
                prints = np.stack([ends[first[1:]] - ends[first[:-1]], other[first[1:]] - other[first[:-1]]], axis=1)
                raw = np.ascontiguousarray(prints).view(np.uint8).reshape(n, 16)
                full = counts > 0
                keys = _bands(table)
                per = np.concatenate(([0], np.cumsum(np.where(full, keys.shape[1], 0))))
                carried = batch.slice(piece.first, n)
                yield pa.RecordBatch.from_arrays(
                    [carried["id"], carried["key"], pa.array(counts, pa.int64()),
                     pa.array([r.tobytes() for r in raw], pa.binary()),
                     pa.array([r.tobytes() for r in table.astype(np.uint8)], pa.binary()),
                     ragged(keys[full].view(np.int64).ravel(), per, pa.int64())],
                    names=["id", "key", "n_shingles", "set_id", "sketch", "bands"])
    return run


def _least_agreement(percent: int) -> float:
    """Slots that two linked sets agree in, but for a chance of about 1e-8."""
    share = percent / 100
    return SLOTS * share - 5.5 * (SLOTS * share * (1 - share)) ** 0.5


def _promising(sketch: np.ndarray, size: int, sketches: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Which of many sets may be linked with one, by sizes and sketches (the
    last byte of every slot)."""
    small, large = np.minimum(sizes, size), np.maximum(sizes, size)
    likely = 100 * small >= percent * large
    at = np.flatnonzero(likely)
    agree = (sketches[at] == sketch).sum(axis=1)
    least = _least_agreement(percent)
    likely[at] = agree >= np.where(small[at] < FEW_SHINGLES, 0.6 * least, least)
    return likely


def _sketches(column: pa.Array) -> np.ndarray:
    """A binary column of sketches as a table of bytes."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint8).reshape(-1, SLOTS)


def _drop_unlikely(percent: int):
    """Pairs with both sketches and sizes to those that may be linked."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            small = np.minimum(batch["n_a"].to_numpy(), batch["n_b"].to_numpy())
            large = np.maximum(batch["n_a"].to_numpy(), batch["n_b"].to_numpy())
            agree = (_sketches(batch["sketch_a"]) == _sketches(batch["sketch_b"])).sum(axis=1)
            least = np.where(small < FEW_SHINGLES, 0.6, 1.0) * _least_agreement(percent)
            yield batch.select(["a", "b"]).filter(pa.array((100 * small >= percent * large) & (agree >= least)))
    return run


class UnionFind:
    """Disjoint sets of nodes, each led by its smallest member."""

    def __init__(self) -> None:
        self.parent: dict[int, int] = {}

    def find(self, x: int) -> int:
        root = x
        while (up := self.parent.setdefault(root, root)) != root:
            root = up
        while self.parent[x] != root:
            self.parent[x], x = root, self.parent[x]
        return root

    def join(self, a: int, b: int) -> None:
        a, b = self.find(a), self.find(b)
        if a != b:
            self.parent[max(a, b)] = min(a, b)

    def links(self) -> pa.Table:
        """One link (a, b) from every node to the leader of its set."""
        nodes = sorted(self.parent)
        return pa.table({"a": pa.array(nodes, pa.int64()), "b": pa.array([self.find(x) for x in nodes], pa.int64())})


def _confirm(size: int, percent: int):
    """Pairs with both texts to the links that hold on the full sets, reduced
    to one link from each node to the smallest one of its group in the task."""
    def sets_of(column: pa.Array) -> Iterator[np.ndarray]:
        for piece in slices(column):
            values, first = shingle_sets(find_words(piece), size)
            for i in range(len(first) - 1):
                yield values[first[i] : first[i + 1]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = UnionFind()
        for batch in batches:
            for a, b, x, y in zip(batch["a"].to_pylist(), batch["b"].to_pylist(),
                                  sets_of(batch["text_a"]), sets_of(batch["text_b"]), strict=True):
                both = len(np.intersect1d(x, y, assume_unique=True))
                if both and 100 * both >= percent * (len(x) + len(y) - both):
                    groups.join(a, b)
        yield from groups.links().to_batches()
    return run


def _confirmed(pairs: DataFrame, leaders: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The links among `pairs` (a, b) whose shingle sets are similar enough."""
    def end(name: str) -> DataFrame:
        return leaders.select(F.col("node").alias(name), F.col("n_shingles").alias(f"n_{name}"),
                              F.col("sketch").alias(f"sketch_{name}"))

    pairs = pairs.join(end("a"), "a").join(end("b"), "b").mapInArrow(
        _drop_unlikely(percent), "a long, b long").checkpoint(eager=True)
    wanted = pairs.select(F.col("a").alias("key")).unionByName(pairs.select(F.col("b").alias("key"))).distinct()
    involved = keep_matching(texts, wanted, "key").dropDuplicates(["key"])
    both = (pairs.join(involved.select(F.col("key").alias("b"), F.col("text").alias("text_b")), "b")
            .join(involved.select(F.col("key").alias("a"), F.col("text").alias("text_a")), "a"))
    return both.select("a", "b", "text_a", "text_b").mapInArrow(
        _confirm(size, percent), "a long, b long").checkpoint(eager=True)


def _group_by_sketch(percent: int):
    """Two blocks of a cluster, or one, to links that gather the members which
    may be linked with one of another component."""
    def run(table: pa.Table) -> pa.Table:
        nodes, components = table["node"].to_numpy(), table["component"].to_numpy()
        sizes, sketches = table["n_shingles"].to_numpy(), _sketches(table["sketch"])
        groups = UnionFind()
        for i in range(len(nodes)):
            others = np.flatnonzero(components[i + 1 :] != components[i]) + i + 1
            near = others[_promising(sketches[i], sizes[i], sketches[others], sizes[others], percent)]
            for j in near.tolist():
                groups.join(int(nodes[i]), int(nodes[j]))
        return groups.links()
    return run


def _compare_texts(size: int, percent: int):
    """Two blocks of a cluster, or one, to the links that hold between members
    of different components; sets are compared as bit masks."""
    def run(table: pa.Table) -> pa.Table:
        nodes, components = table["node"].to_numpy(), table["component"].to_numpy()
        sizes, sketches = table["n_shingles"].to_numpy(), _sketches(table["sketch"])
        sets: list[np.ndarray] = []
        for piece in slices(table["text"]):
            values, first = shingle_sets(find_words(piece), size)
            sets += [values[first[i] : first[i + 1]] for i in range(len(first) - 1)]
        known = np.unique(np.concatenate(sets))
        masks = []
        for own in sets:
            bits = np.zeros(len(known), dtype=np.uint8)
            bits[np.searchsorted(known, own)] = 1
            masks.append(int.from_bytes(np.packbits(bits).tobytes()))
        joined, links = UnionFind(), UnionFind()
        for i in range(len(nodes)):
            others = np.flatnonzero(components[i + 1 :] != components[i]) + i + 1
            near = others[_promising(sketches[i], sizes[i], sketches[others], sizes[others], percent)]
            for j in near.tolist():
                a, b = int(components[i]), int(components[j])
                if joined.find(a) == joined.find(b):
                    continue
                both = (masks[i] & masks[j]).bit_count()
                if 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
                    joined.join(a, b)
                    links.join(int(nodes[i]), int(nodes[j]))
        return links.links()
    return run


def _in_pairs_of_blocks(rows: DataFrame, most_rows: int) -> DataFrame:
    """The rows of every cluster, once for each pair (one, two) of its blocks
    that may hold different components.

    Components that fill a block have blocks of their own, which are not
    compared with each other; all others of the cluster share blocks."""
    large = (F.col("in_component") >= most_rows) | (F.col("shingles") >= BLOCK_SHINGLES)
    per = rows.groupBy("cluster", "component").agg(
        F.count(F.lit(1)).alias("in_component"), F.sum("n_shingles").alias("shingles"))
    owners = per.withColumn("owner", F.when(large, F.col("component")))
    parts = owners.groupBy("cluster", "owner").agg(F.greatest(
        F.ceil(F.sum("in_component") / most_rows), F.ceil(F.sum("shingles") / BLOCK_SHINGLES)).cast("int").alias("parts"))
    placed = (rows.join(owners.select("cluster", "component", "owner"), ["cluster", "component"]).alias("r")
              .join(parts.alias("p"), (F.col("r.cluster") == F.col("p.cluster")) & F.col("r.owner").eqNullSafe(F.col("p.owner")))
              .select("r.*", F.struct(F.col("r.owner").alias("owner"),
                                      F.pmod(F.xxhash64("node"), F.col("parts")).cast("int").alias("part")).alias("block")))
    blocks = parts.select("cluster", F.explode(F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1), lambda i: F.struct("owner", i.alias("part")))).alias("block"))
    pairs = blocks.withColumnRenamed("block", "one").join(blocks.withColumnRenamed("block", "two"), "cluster").filter(
        (F.col("one") <= F.col("two")) & (F.col("one.owner").isNull() | ~F.col("one.owner").eqNullSafe(F.col("two.owner"))))
    ends = pairs.withColumn("block", F.explode(F.array_distinct(F.array("one", "two"))))
    return placed.join(ends, ["cluster", "block"]).drop("block", "owner")


def _links_left(met: DataFrame, labels: DataFrame, leaders: DataFrame, texts: DataFrame, size: int,
                percent: int) -> DataFrame | None:
    """Links between members of a bucket that the hubs have not brought
    together, or None.

    Buckets that still hold several components are gathered into clusters that
    share no bucket with each other.  A cluster is cut into blocks of bounded
    size, and each pair of blocks is compared in one task by sketches.  What
    they bring together forms smaller clusters, which are compared by texts."""
    apart = met.join(labels, "node", "left").select(
        "bucket", "node", F.coalesce("component", "node").alias("component"))
    open_buckets = apart.groupBy("bucket").agg(
        F.min("component").alias("x"), F.max("component").alias("y"), F.min("node").alias("least")).filter("x <> y")
    left = apart.join(open_buckets.select("bucket", "least"), "bucket").select(
        "node", "component", "least").distinct().checkpoint(eager=True)
    if left.isEmpty():
        return None
    clusters = component_labels(left, "node", "least").withColumnRenamed("component", "cluster")
    rows = (left.select("node", "component").distinct().join(clusters, "node")
            .join(leaders.select("node", "n_shingles", "sketch"), "node").checkpoint(eager=True))
    near = _in_pairs_of_blocks(rows, SKETCH_ROWS).groupBy("cluster", "one", "two").applyInArrow(
        _group_by_sketch(percent), "a long, b long").checkpoint(eager=True)
    if near.isEmpty():
        return None
    closer = component_labels(near, "a", "b").withColumnRenamed("component", "cluster")
    rows = rows.drop("cluster").join(closer, "node").checkpoint(eager=True)
    involved = keep_matching(texts, rows.select(F.col("node").alias("key")), "key").dropDuplicates(["key"])
    sent = _in_pairs_of_blocks(rows, BLOCK_ROWS).join(involved.withColumnRenamed("key", "node"), "node")
    return sent.groupBy("cluster", "one", "two").applyInArrow(
        _compare_texts(size, percent), "a long, b long").checkpoint(eager=True)


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5,
                          percent: int = 80) -> DataFrame:
    """(id, n_shingles, component_id, kept, text_key) for every row of `docs`.

    Rows are linked when 100 * shared shingles >= percent * all shingles of
    both; component_id is the smallest id reachable over links, and kept marks
    the row that has it.  Rows that repeat that id and text are all marked;
    text_key, a hash of the text, tells rows of one id apart.  A text with fewer
    than `shingle_words` words is one shingle; a NULL, empty or blank text has
    none and is linked with nothing, so it keeps its own id.  Ids that are
    NULL take part, but never lead a group that has another id.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.xxhash64(text_col).alias("key"), F.col(text_col).alias("text"))
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("key"), F.col(text_col).alias("text"))
    id_type = docs.schema[id_col].dataType.simpleString()
    described = rows.mapInArrow(
        _describe(shingle_words),
        f"id {id_type}, key long, n_shingles long, set_id binary, sketch binary, bands array<long>",
    ).checkpoint(eager=True)
    filled = described.filter("n_shingles > 0")
    classes = filled.groupBy("set_id").agg(F.min("key").alias("node"), F.min("id").alias("least_id"))
    leaders = filled.join(classes.select("node"), filled["key"] == F.col("node")).select(
        "node", "bands", "n_shingles", "sketch").dropDuplicates(["node"]).checkpoint(eager=True)
    slots = leaders.select(F.explode("bands").alias("bucket"), "node")
    shared = slots.groupBy("bucket").agg(F.count(F.lit(1)).alias("members")).filter("members > 1")
    met = keep_matching(slots, shared.checkpoint(eager=True), "bucket").checkpoint(eager=True)

    company = met.join(met.groupBy("bucket").agg(F.count(F.lit(1)).alias("members")), "bucket").groupBy("node").agg(
        F.sum("members").alias("company"))
    rated = met.join(company, "node")
    hubs = rated.groupBy("bucket").agg(F.max(F.struct("company", "node"))["node"].alias("hub"))
    pairs = met.join(hubs, "bucket").filter("node <> hub").select(
        F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")).distinct()
    links = _confirmed(pairs, leaders, texts, shingle_words, percent)
    labels = component_labels(links, "a", "b").checkpoint(eager=True)

    extra = _links_left(met, labels, leaders, texts, shingle_words, percent)
    if extra is not None and not extra.isEmpty():
        labels = component_labels(links.unionByName(extra), "a", "b").checkpoint(eager=True)

    named = classes.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = named.groupBy("component").agg(F.min("least_id").alias("component_id"))
    by_set = named.join(least, "component").select("set_id", "component_id")
    return described.join(by_set, "set_id", "left").select(
        F.col("id").alias(id_col), "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"),
        "key",
    ).select(id_col, "n_shingles", "component_id", F.col(id_col).eqNullSafe(F.col("component_id")).alias("kept"),
             F.col("key").alias("text_key"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5,
                         percent: int = 80) -> DataFrame:
    """`docs` with one row of each group of near duplicates: the one with the
    smallest id.  Of rows that repeat an id and a text one stays."""
    groups = near_duplicate_groups(docs, id_col, text_col, shingle_words, percent)
    rows = groups.filter("kept").groupBy(F.col(id_col).alias("_id"), F.col("text_key").alias("_key")).agg(
        F.count(F.lit(1)).alias("_rows")).checkpoint(eager=True)
    keyed = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("key"), F.struct("*").alias("row"))
    kept = keyed.join(small_or_shuffled(rows.select("_id", "_key")),
                      F.col("id").eqNullSafe(F.col("_id")) & (F.col("key") == F.col("_key")), "left_semi")
    if not rows.filter("_rows > 1").isEmpty():
        kept = kept.dropDuplicates(["id", "key"])
    return kept.select("row.*")
