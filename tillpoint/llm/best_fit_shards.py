"""Sharding by best-fit-decreasing bin packing: equal texts stay together, shards come out equally large.

Groups of equal texts are the indivisible items. Those that hold a noticeable share of a shard are packed
one by one; the rest is first gathered into parcels by hash, so the number of items to pack depends on the
number of shards and not on the corpus. Items enter, largest first, the open shard with the least room
that still takes them.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillpoint.session import work_root

#: Parcels per shard; a parcel or a group packed by itself is near this fraction of a shard.
PARCELS = 1024
#: Rows that are numbered together within a shard.
RUN_ROWS = 50_000


class RoomTree:
    """Open bins in a binary tree over their remaining room.

    Every node counts the bins below it. The depth is the bit length of the capacity, whatever the order
    of insertion, so a search takes that many steps.
    """

    def __init__(self, capacity: int):
        self.bits = max(capacity.bit_length(), 1)
        self.count: dict[tuple[int, int], int] = {}
        self.bins: dict[int, list[int]] = {}

    def _change(self, room: int, by: int) -> None:
        for level in range(self.bits + 1):
            node = (level, room >> level)
            self.count[node] = self.count.get(node, 0) + by

    def add(self, room: int, number: int) -> None:
        self._change(room, 1)
        self.bins.setdefault(room, []).append(number)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Removes and returns (room, bin) with the least room of at least ``size``."""
        level, prefix = 0, size
        while not self.count.get((level, prefix)):
            while prefix & 1 and level < self.bits:  # no sibling to the right: go up
                level, prefix = level + 1, prefix >> 1
            if level >= self.bits:
                return None
            prefix += 1
        while level:
            level, prefix = level - 1, prefix << 1
            if not self.count.get((level, prefix)):
                prefix += 1
        self._change(prefix, -1)
        return prefix, self.bins[prefix].pop()


def best_fit_decreasing(sizes: list[int], capacity: int) -> tuple[list[int], int]:
    """The bin of each item and the number of bins; an item above the capacity gets a bin of its own."""
    tree, bins, used = RoomTree(capacity), [0] * len(sizes), 0
    for item in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        room, number = tree.take_tightest(sizes[item]) or (max(capacity, sizes[item]), used)
        used += number == used
        bins[item] = number
        tree.add(room - sizes[item], number)
    return bins, used


def _pack_level(sizes: list[int], n_bins: int) -> list[int]:
    """Best-fit-decreasing bins at the smallest capacity found that needs at most ``n_bins``."""
    low = max(-(-sum(sizes) // n_bins), max(sizes), 1)
    high = low + max(sizes)
    while best_fit_decreasing(sizes, high)[1] > n_bins:
        high += max(sizes)
    while low < high:
        middle = (low + high) // 2
        if best_fit_decreasing(sizes, middle)[1] <= n_bins:
            high = middle
        else:
            low = middle + 1
    return best_fit_decreasing(sizes, high)[0]


def pack_into(sizes: list[int], n_bins: int) -> list[int]:
    """The bin of each item, with bins as equal as the items allow.

    An item above the fair share gets a bin of its own. Where items are so large that some must share a bin
    above the fair share, the fullest bin is closed. The rest is packed anew into the bins that are left, at
    a capacity for what is left.
    """
    bins, total = [0] * len(sizes), sum(sizes)
    rest = sorted(range(len(sizes)), key=lambda i: -sizes[i])
    for number in range(n_bins):
        if not rest:
            break
        fair = total / (n_bins - number)
        closed = {rest[0]}
        if sizes[rest[0]] <= fair:
            level, loads = _pack_level([sizes[i] for i in rest], n_bins - number), Counter()
            for item, at in zip(rest, level):
                bins[item] = number + at
                loads[at] += sizes[item]
            fullest, load = loads.most_common(1)[0]
            if load <= 1.01 * fair + 1:
                break
            closed = {item for item, at in zip(rest, level) if at == fullest}
        for item in closed:
            bins[item] = number
            total -= sizes[item]
        rest = [item for item in rest if item not in closed]
    return bins


def _text_key(text: Column) -> Column:
    return F.coalesce(F.unhex(F.md5(text.cast("binary"))), F.lit(b""))


def shard_by_size(docs: DataFrame, n_shards: int = 8) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` for every row of ``docs``
    (``doc_id``, ``text``).

    The size is the text's UTF-8 bytes plus one. Shards are nearly equal in size; a group of equal texts
    above the fair share has a shard of its own, and the others are equal among themselves. Missing texts
    are one group. ``slot`` counts a shard's rows from 0.
    """
    work_root(docs.sparkSession)
    text = F.coalesce(F.col("text"), F.lit(""))
    key = _text_key(F.col("text"))
    rows = docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), key.alias("key"),
        F.pmod(F.xxhash64(key), F.lit(n_shards * PARCELS)).alias("parcel")).checkpoint()

    groups = rows.groupBy("parcel", "key").agg(F.sum("size").alias("size"))
    total = rows.agg(F.sum("size")).first()[0] or 0
    single = F.col("size") * n_shards * PARCELS > total  # fewer than n_shards * PARCELS groups are this large
    units = (groups.groupBy("parcel", F.when(single, F.col("key")).alias("own"))
             .agg(F.sum("size").alias("size")).orderBy("parcel", "own").collect())
    bins = pack_into([u["size"] for u in units], n_shards)
    placed = [(u.parcel, None if u.own is None else bytes(u.own), b) for u, b in zip(units, bins)]
    plan = docs.sparkSession.createDataFrame(placed, "parcel long, own binary, bin int")
    own = plan.where("own is not null").select(F.col("own").alias("key"), F.col("bin").alias("own_bin"))
    shared = plan.where("own is null").select("parcel", F.col("bin").alias("parcel_bin"))
    # both tables have at most 2 * n_shards * PARCELS rows
    sharded = (rows.join(F.broadcast(own), "key", "left").join(F.broadcast(shared), "parcel", "left")
               .select("doc_id", "size", "text_crc32", F.coalesce("own_bin", "parcel_bin").alias("shard")))
    return _number_slots(sharded, rows.count())


def _number_slots(sharded: DataFrame, n_rows: int) -> DataFrame:
    """Adds ``slot``: each shard's rows are dealt into runs by hash, and a run starts where the ones
    before it end."""
    runs = max(1, n_rows // RUN_ROWS)
    rows = sharded.withColumn("run", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(runs)))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("run")) - F.col("n")
    starts = rows.groupBy("shard", "run").agg(F.count("*").alias("n")).select("shard", "run", before.alias("start"))
    at = F.row_number().over(Window.partitionBy("shard", "run").orderBy("doc_id", "text_crc32"))
    return rows.withColumn("at", at).join(starts, ["shard", "run"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("at") - 1).alias("slot"))


def shard_report(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document of a folder's table, in eight shards of equal bytes."""
    placed = shard_by_size(spark.read.parquet(f"{folder}/documents.parquet"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
