"""Balanced shards by label propagation, in DataFrame expressions only.

Documents with equal texts are linked.  Everyone starts in a shard drawn by a
hash; in each round, linked documents move to the shard that holds most of
their group and has room, as far as that shard's quota allows, so fewer links
are cut.  A group is kept as its number of documents per shard, so a group of
any size costs at most one row per shard.  Groups that are still parted then
follow their largest part.  At the end all documents are put in order by shard
and group, and the order is cut into shards of equal count: each cut parts one
group at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voyage_ledger.llm.sized_join import small_or_shuffled
from voyage_ledger.session import ensure_checkpoint_dir

SHARDS = 40
ROUNDS = 4
_BUCKETS = 256


def number_in_ranges(df: DataFrame, order: list[str], name: str) -> DataFrame:
    """Adds the position of each row, from 0, in the order of some columns.
    Rows are sorted in ranges, which are shifted by the sizes of those before."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = (df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
              .withColumn("_at", F.monotonically_increasing_id()).checkpoint(eager=True))
    sizes = placed.groupBy(F.shiftright("_at", 33).alias("_range")).agg(F.count(F.lit(1)).alias("_n"))
    before = sizes.select("_range", (F.sum("_n").over(Window.orderBy("_range")) - F.col("_n")).alias("_before"))
    return (placed.withColumn("_range", F.shiftright("_at", 33)).join(F.broadcast(before), "_range")
            .withColumn(name, F.col("_before") + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1)))
            .drop("_at", "_range", "_before"))


def _propagate(state: DataFrame, room: list[int]) -> DataFrame:
    """One round over (group, shard, n): within each target's room, documents
    move to the shard with most of their group."""
    free = F.array(*[F.lit(max(0, r)).cast("long") for r in room])
    wish = state.groupBy("group").agg(
        F.max_by("shard", F.struct((F.get(free, F.col("shard")) > 0).alias("open"), "n", "shard")).alias("target"),
        F.count(F.lit(1)).alias("spread"))
    rows = state.join(wish, "group").withColumn("bucket", F.pmod(F.xxhash64("group"), F.lit(_BUCKETS)))
    moving = (F.col("shard") != F.col("target")) & (F.get(free, F.col("target")) > 0)
    asked = rows.filter(moving).groupBy("target", "bucket").agg(F.sum("n").alias("asked"))
    before = F.sum("asked").over(Window.partitionBy("target").orderBy("bucket")) - F.col("asked")
    share = asked.select("target", "bucket", F.least(F.lit(1.0), F.greatest(F.lit(0.0), (
        F.get(free, F.col("target")) - before) / F.col("asked"))).alias("share"))
    moved = F.when(moving, F.floor(F.col("n") * F.coalesce("share", F.lit(0.0)))).otherwise(F.lit(0))
    after = rows.join(F.broadcast(share), ["target", "bucket"], "left").withColumn("moved", moved)
    pairs = F.array(F.struct(F.col("shard"), (F.col("n") - F.col("moved")).alias("n")),
                    F.struct(F.col("target").alias("shard"), F.col("moved").alias("n")))
    return after.select("group", F.inline(pairs)).filter("n > 0").groupBy("group", "shard").agg(F.sum("n").alias("n"))


def balanced_shards(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shards: int = SHARDS,
                    rounds: int = ROUNDS) -> DataFrame:
    """(id, size, text_crc32, shard, slot) for every row of `docs`.

    Shards hold equally many rows, or one more; slots count from 0 in each.
    size is the UTF-8 length of the text plus 16.  Rows with equal texts share
    a shard, but for at most one text at each boundary between two shards; a
    text with more rows than a shard holds fills neighbouring ones.  NULL and
    empty texts count as equal.  Repeated rows and NULL ids are rows like others.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), F.xxhash64(text).alias("group")).checkpoint(eager=True)
    draw = F.pmod(F.xxhash64("id", F.lit(17)), F.lit(1_000_003)) / F.lit(1_000_003)
    total = rows.count()
    first = rows.groupBy("group", F.floor(draw * shards).cast("int").alias("shard")).agg(F.count(F.lit(1)).alias("n"))
    linked = first.groupBy("group").agg(F.sum("n").alias("members")).filter("members > 1")
    state = first.join(linked.select("group"), "group").checkpoint(eager=True)

    def room() -> list[int]:
        used = {r.shard: r.n for r in state.groupBy("shard").agg(F.sum("n").alias("n")).collect()}
        return [total // shards - used.get(k, 0) for k in range(shards)]

    for _ in range(rounds):
        state = _propagate(state, room()).checkpoint(eager=True)

    # Every group gets one label; those that fill a shard or more stand first, so
    # that they begin at a boundary. Unlinked documents are drawn in proportion to
    # the room that is left.
    largest = F.max_by("shard", F.struct("n", F.xxhash64("group", "shard")))
    state = state.groupBy("group").agg(largest.alias("shard"), F.sum("n").alias("n")).withColumn(
        "shard", F.when(F.col("n") >= max(1, total // shards), -1).otherwise(F.col("shard"))).checkpoint(eager=True)
    left = [max(0, r) for r in room()]
    bounds = [sum(left[: k + 1]) / max(1, sum(left)) for k in range(shards)]
    alone = F.size(F.filter(F.array(*map(F.lit, bounds[:-1])), lambda b: b <= F.col("draw")))
    labels = state.select("group", F.col("shard").alias("label"))
    labelled = rows.withColumn("draw", draw).join(small_or_shuffled(labels), "group", "left").withColumn(
        "label", F.coalesce("label", alone)).drop("draw")
    placed = number_in_ranges(labelled, ["label", "group", "id"], "at")
    few, more = total // shards, total % shards
    large = F.col("at") < more * (few + 1)
    shard = F.when(large, F.floor(F.col("at") / (few + 1))).otherwise(
        more + F.floor((F.col("at") - more * (few + 1)) / max(few, 1))).cast("int")
    start = F.when(large, F.col("shard") * (few + 1)).otherwise(F.col("shard") * few + more)
    return placed.withColumn("shard", shard).select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("at") - start).cast("long").alias("slot"))
