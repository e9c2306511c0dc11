"""Shards of equal size that keep copies of a text together.

Balanced label propagation: documents with equal texts are linked. Each starts
in a shard picked by hash. In every round linked documents move to the shard
where most of their neighbours are, as far as that shard has room. Documents
without links then fill the shards up, which makes all counts equal to within
one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crateflow.session import stored

#: Rows that one task numbers, about.
BUCKET_ROWS = 200_000
#: Steps in which a shard's room is granted to the groups that want it.
QUOTA_STEPS = 256


def numbered(rows: DataFrame, within: list[str], total: int) -> DataFrame:
    """``rows`` with ``n``: 0, 1, ... inside each combination of ``within``, in the order of the column ``spot``.

    ``spot`` is a hash, so its remainder splits even one huge group into
    buckets of about ``BUCKET_ROWS`` rows. Each bucket is numbered on its own,
    and sums over the buckets' counts say where it begins.
    """
    spread = rows.withColumn("bucket", F.pmod("spot", F.lit(max(1, total // BUCKET_ROWS))))
    keys = [*within, "bucket"]
    counts = spread.groupBy(*keys).agg(F.count("*").alias("held"))
    begins = counts.select(*keys, (F.sum("held").over(Window.partitionBy(*within).orderBy("bucket")) - F.col("held")).alias("begin"))
    place = F.row_number().over(Window.partitionBy(*keys).orderBy("spot", "doc_id")) - 1
    return spread.withColumn("place", place).join(begins, keys).withColumn("n", F.col("begin") + F.col("place")).drop("bucket", "begin", "place")


def _linked_documents(docs: DataFrame, capacity: int) -> DataFrame:
    """Marks which rows share their text with others, and names the group that should stay together.

    A group that would fill more than four fifths of a shard is cut into parts
    that do not.
    """
    groups = docs.filter("text_id is not null").groupBy("text_id").agg(F.count("*").alias("members")).filter("members > 1")
    part = F.pmod("spot", F.floor(F.col("members") / F.lit(0.8 * capacity)) + 1)
    return docs.join(groups, "text_id", "left").select(
        "doc_id", "size", "text_crc32", "spot", F.when(F.col("members") > 1, F.xxhash64("text_id", part)).alias("block")
    )


def _propagate(rows: DataFrame, room: list[int], capacity: int) -> DataFrame:
    """One round: ``rows`` (all linked) after the moves that quotas allow, with ``settled``.

    A group wants the shard that holds most of its members, among those with
    ``room`` for all of them. Groups that already sit together stay. The others
    come in the order of a hash, until the shard is full.
    """
    votes = rows.groupBy("block", "shard").agg(F.count("*").alias("votes"), F.max("settled").alias("settled"))
    votes = votes.withColumn("members", F.sum("votes").over(Window.partitionBy("block")))
    rooms = F.array(*map(F.lit, room))
    fits = F.col("settled") | (rooms[F.col("shard")] >= F.col("members"))
    wide = F.filter(F.sequence(F.lit(0), F.lit(len(room) - 1)), lambda s: F.get(rooms, s) >= F.col("members"))
    wants = votes.groupBy("block", "members").agg(
        F.max_by("shard", F.when(fits, F.struct("votes", F.xxhash64("block", "shard")))).alias("near"),
        F.max("settled").alias("was_settled"),
    )
    any_wide = F.get(wide, F.pmod(F.xxhash64("block"), F.greatest(F.size(wide), F.lit(1))).cast("int"))
    wants = wants.withColumn("want", F.coalesce("near", any_wide)).filter("want is not null")
    step = F.when(F.col("was_settled"), 0).otherwise(1 + F.pmod(F.xxhash64("block"), F.lit(QUOTA_STEPS)))
    wants = wants.withColumn("step", step)
    demand = wants.groupBy("want", "step").agg(F.sum("members").alias("members"))
    filled = F.sum("members").over(Window.partitionBy("want").orderBy("step"))
    granted = demand.select("want", "step", (filled <= capacity).alias("granted"))
    moves = wants.join(F.broadcast(granted), ["want", "step"]).filter("granted").select("block", "want")
    return rows.join(moves, "block", "left").select(
        "doc_id", "size", "text_crc32", "spot", "block", F.coalesce("want", "shard").alias("shard"), F.col("want").isNotNull().alias("settled")
    )


def balanced_shards(docs: DataFrame, shards: int = 40, rounds: int = 4) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` for each row of ``docs(doc_id, text)``.

    Shard sizes in rows differ by one at most; slots count up from 0 in each
    shard. ``size`` is the text's UTF-8 bytes plus 16. A null text has no
    bytes, no checksum and no links. Repeated rows are rows like any other.
    """
    sized = docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32("text").alias("text_crc32"),
        F.unhex(F.md5("text")).alias("text_id"),
        F.xxhash64("doc_id", "text").alias("spot"),
    )
    sized = stored(sized, "sizes")
    total = sized.count()
    room = [total // shards + (s < total % shards) for s in range(shards)]
    capacity = max(1, total // shards)
    first_shard = F.pmod(F.xxhash64("spot"), F.lit(shards)).cast("int")
    rows = stored(_linked_documents(sized, capacity).withColumn("shard", first_shard), "links")
    linked = rows.filter("block is not null").withColumn("settled", F.lit(False))
    free_rows = [capacity] * shards
    for _ in range(rounds):
        linked = stored(_propagate(linked, free_rows, capacity), "labels")
        loads = {r.shard: r.load for r in linked.filter("settled").groupBy("shard").agg(F.count("*").alias("load")).collect()}
        free_rows = [capacity - loads.get(s, 0) for s in range(shards)]
        if linked.filter("not settled").isEmpty():
            break
    # Linked documents keep their shard up to its room; settled groups come first.
    capacity_of = F.array(*map(F.lit, room))[F.col("shard")]
    settled = numbered(linked.filter("settled"), ["shard"], total)
    kept = settled.filter(F.col("n") < capacity_of)
    held = {r.shard: r.held for r in kept.groupBy("shard").agg(F.count("*").alias("held")).collect()}
    # All others fill the rest in one long row, cut where a shard is full.
    free = rows.filter("block is null").select("doc_id", "size", "text_crc32", "spot")
    columns = free.columns
    for more in (linked.filter("not settled"), settled.filter(F.col("n") >= capacity_of)):
        free = free.unionByName(more.select(columns))
    starts, at = [], 0
    for s in range(shards):
        starts.append(at)
        at += room[s] - held.get(s, 0)
    line = F.array(*(F.lit(x).cast("long") for x in starts))
    # The last shard that begins at or before the row's number; shards without room begin where the next one does.
    shard = (F.size(F.filter(line, lambda begin: begin <= F.col("n"))) - 1).cast("int")
    offset = F.array(*(F.lit(held.get(s, 0)).cast("long") for s in range(shards)))
    filled = numbered(free, [], total).withColumn("shard", shard)
    filled = filled.withColumn("slot", F.col("n") - line[F.col("shard")] + offset[F.col("shard")])
    return kept.withColumn("slot", F.col("n")).select(*columns, "shard", "slot").unionByName(filled.select(*columns, "shard", "slot")).drop("spot")
