"""Sharding: best-fit-decreasing bin packing of groups that stay together."""

from bisect import bisect_left

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumkit.llm.running import running_total
from forumkit.session import reliable_checkpoint

#: Items per shard, at most, of each kind (large groups, bundles of small ones): the driver
#: packs no more than twice this number times the number of shards.
ITEMS_PER_SHARD = 1024
#: Rows that one task numbers at a time.
BUCKET_ROWS = 50_000


class RoomTree:
    """Bins by remaining room in a balanced tree of two levels: short sorted leaves under one
    sorted list of their largest entries. A leaf splits in half when it is full."""

    LEAF = 512

    def __init__(self, entries):
        entries = sorted(entries)
        self.leaves = [entries[i:i + self.LEAF // 2] for i in range(0, len(entries), self.LEAF // 2)]
        self.largest = [leaf[-1] for leaf in self.leaves]

    def add(self, entry):
        i = min(bisect_left(self.largest, entry), len(self.leaves) - 1)
        if i < 0:
            self.leaves, self.largest = [[entry]], [entry]
            return
        leaf = self.leaves[i]
        leaf.insert(bisect_left(leaf, entry), entry)
        if len(leaf) > self.LEAF:
            self.leaves[i:i + 1] = [leaf[:self.LEAF // 2], leaf[self.LEAF // 2:]]
            self.largest[i:i + 1] = [leaf[self.LEAF // 2 - 1], leaf[-1]]
        self.largest[i] = self.leaves[i][-1]

    def take_tightest(self, size):
        """Remove and return the (room, bin) of least room that still holds ``size``, or None."""
        i = bisect_left(self.largest, (size, -1))
        if i == len(self.leaves):
            return None
        leaf = self.leaves[i]
        entry = leaf.pop(bisect_left(leaf, (size, -1)))
        if leaf:
            self.largest[i] = leaf[-1]
        else:
            del self.leaves[i], self.largest[i]
        return entry


def pack(items: list[tuple[int, int]], capacity: int) -> dict[int, int]:
    """Best-fit-decreasing: the bin of each item (key, size), opening as few bins as it can.

    Items go largest first, ties by key, into the fullest bin with room for them. An item
    larger than ``capacity`` gets a bin of its own.
    """
    tree, bins, where = RoomTree([]), 0, {}
    for key, size in sorted(items, key=lambda item: (-item[1], item[0])):
        entry = tree.take_tightest(size)
        room, bin_ = entry if entry else (max(capacity, size), bins)
        bins += entry is None
        where[key] = bin_
        tree.add((room - size, bin_))
    return where


def pack_into(items: list[tuple[int, int]], shards: int) -> dict[int, int]:
    """Pack all items into ``shards`` bins of the smallest capacity that best-fit-decreasing
    manages, found by bisection."""
    total = sum(size for _, size in items)
    low = max([-(-total // shards), *(size for _, size in items)])
    high = low + max([0, *(size for _, size in items)])
    best = None
    while best is None or low < high:
        capacity = high if best is None else (low + high) // 2
        where = pack(items, capacity)
        if max(where.values(), default=0) < shards:
            best, high = where, capacity
        elif best is None:
            high = 2 * high
        else:
            low = capacity + 1
    return best


def byte_size(text: Column) -> Column:
    """UTF-8 bytes of a text and one for its end; 1 for a null text."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def shard_documents(documents: DataFrame, shards: int = 16) -> DataFrame:
    """Deal all documents over ``shards`` shards of near equal bytes, equal texts together.

    The result has the columns of ``documents`` in ``doc`` and besides it size and shard.
    Groups of equal texts are packed best-fit-decreasing. Groups far smaller than a shard are
    first bundled by hash, so the number of items to pack depends on ``shards`` alone. A group
    that outgrows a shard's even share can't stay whole in shards of equal size: it is cut
    into pieces by doc_id. Null texts are equal to each other. An empty table gives an
    empty result; further columns stay inside ``doc``.
    """
    spark = documents.sparkSession
    group = F.coalesce(F.md5("text"), F.lit(""))
    sizes = reliable_checkpoint(spark, documents.groupBy(group.alias("group"))
                                .agg(F.sum(byte_size(F.col("text"))).alias("bytes")))
    total = sizes.agg(F.sum("bytes")).first()[0] or 0
    share = max(1, total // shards)
    small = max(1, share // ITEMS_PER_SHARD)
    large = sizes.where(F.col("bytes") >= small).withColumn(
        "pieces", F.when(F.col("bytes") > share, F.ceil(F.col("bytes") * 64 / share)).otherwise(1).cast("int"))

    def piece(pieces: Column) -> Column:
        return F.pmod(F.xxhash64("doc_id"), pieces)

    def bundle(key: Column) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(shards * ITEMS_PER_SHARD))

    # Items are named by hash, or by the number of their bundle.
    named = F.broadcast(large.select("group", "pieces"))
    rows = (documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("doc"),
                             byte_size(F.col("text")).alias("size"), group.alias("group"),
                             F.xxhash64("doc_id").alias("_id"))
            .join(named, "group", "left")
            .withColumn("item", F.when(F.col("pieces").isNull(), bundle(F.col("group")))
                        .otherwise(F.xxhash64("group", F.pmod(F.col("_id"), F.coalesce("pieces", F.lit(1)))))))
    items = [(r["item"], r["bytes"]) for r in
             rows.groupBy("item").agg(F.sum("size").alias("bytes")).collect()]
    where = pack_into(items, shards)
    # An Arrow table reaches the executors as it is; a list would start further Python workers there to convert it.
    packed = spark.createDataFrame(pa.table({"item": pa.array(list(where), pa.int64()),
                                             "shard": pa.array(list(where.values()), pa.int32())}))
    return rows.join(F.broadcast(packed), "item").select("doc", "size", "shard")


def number_rows(df: DataFrame, by: str, order: list[str], out: str) -> DataFrame:
    """Number the rows of each ``by`` from 0 without gaps, in order of a hash of ``order``."""
    buckets = max(1, df.count() // BUCKET_ROWS)
    return running_total(df, [by], F.pmod(F.xxhash64(*order), F.lit(buckets)),
                         [F.col(c) for c in order], F.lit(1), out).withColumn(out, F.col(out) - 1)
