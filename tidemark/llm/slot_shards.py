"""Sharding by fixed virtual slots.

Records are hashed into a fixed number of slots, far more than there are shards. A stored map gives each
slot its shard. Growing, shrinking or evening out the shards edits the map and writes it as a new version;
records never change their slot, so only those of edited slots move.

The map has one row a slot, at most :data:`SLOTS`, which bounds what is collected, edited and broadcast.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidemark.llm.storage import checkpoint

SLOTS = 16_384


def slot_of(key: Column | str, spare: Column | str, slots: int = SLOTS) -> Column:
    """The slot of a record, from its key alone; records without a key are spread by ``spare`` instead."""
    key = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.when(key.isNotNull(), F.xxhash64(key)).otherwise(F.xxhash64(spare)), F.lit(slots)).cast("int")


def edit_map(shard_of: dict[int, int], size_of: dict[int, int], shards: int) -> dict[int, int]:
    """The slot-to-shard map edited so that shard sizes are even.

    Slots without a shard, or with one beyond ``shards``, are placed. A shard above the mean first gives up
    slots, largest first, as long as it stays at the mean or above. What is to be placed goes, largest first, to
    the shard that is smallest by then. All other slots stay.
    """
    members: list[list[int]] = [[] for _ in range(shards)]
    loose = []
    for slot in size_of:
        shard = shard_of.get(slot, shards)
        (members[shard] if shard < shards else loose).append(slot)
    loads = [sum(size_of[slot] for slot in slots) for slots in members]
    mean = sum(size_of.values()) / shards
    for shard, slots in enumerate(members):
        for slot in sorted(slots, key=lambda s: (-size_of[s], s)):
            if size_of[slot] and loads[shard] - size_of[slot] >= mean:
                loads[shard] -= size_of[slot]
                loose.append(slot)
    edited = {slot: shard_of[slot] for slots in members for slot in slots}  # loose slots are placed anew below
    queue = [(load, shard) for shard, load in enumerate(loads)]
    heapq.heapify(queue)
    for slot in sorted(loose, key=lambda s: (-size_of[s], s)):
        load, shard = queue[0]
        edited[slot] = shard
        heapq.heapreplace(queue, (load + size_of[slot], shard))
    return edited


def save_map(spark: SparkSession, path: str, version: int, shard_of: dict[int, int]) -> None:
    """Write a new version of the map; it is an error if that version exists."""
    rows = spark.createDataFrame(sorted(shard_of.items()), "slot int, shard int")
    rows.coalesce(1).write.parquet(f"{path}/version={version}")


def load_map(spark: SparkSession, path: str, version: int | None = None) -> tuple[int, dict[int, int]]:
    """A version of the map, the latest by default, with its number."""
    versions = spark.read.schema("slot int, shard int, version int").parquet(path)
    if version is None:
        version = versions.agg(F.max("version")).first()[0]
    return version, {r.slot: r.shard for r in versions.where(F.col("version") == version).collect()}


def assign_shards(df: DataFrame, map_path: str, shards: int, key: str, size: str, spare: str,
                  slots: int = SLOTS) -> DataFrame:
    """Put every row into a shard by its slot and give it its place there.

    The map at ``map_path`` is edited for the rows' sizes and stored as its next version, or as version 1 if
    the folder holds none. ``size`` names a column of whole numbers (null counts as 0). Adds ``virtual_slot``,
    ``shard`` and ``place``, which counts from 0 without gaps within a shard; existing columns of these names
    are replaced. Repeated rows share a slot and get a place each; an empty table stays empty.

    The rows are checkpointed, so pass only the columns that are needed with the shard.
    """
    spark = df.sparkSession
    slotted = checkpoint(df.drop("shard", "place").withColumn("virtual_slot", slot_of(key, spare, slots)))
    sums = slotted.groupBy("virtual_slot").agg(F.sum(F.coalesce(size, F.lit(0))).alias("size"),
                                               F.count("*").alias("n")).collect()
    size_of = dict.fromkeys(range(slots), 0) | {r.virtual_slot: r.size for r in sums}
    version, known = load_map(spark, map_path) if _exists(spark, map_path) else (0, {})
    shard_of = edit_map(known, size_of, shards)
    save_map(spark, map_path, version + 1, shard_of)

    before, filled = [], [0] * shards
    for row in sorted(sums, key=lambda r: r.virtual_slot):
        shard = shard_of[row.virtual_slot]
        before.append((row.virtual_slot, shard, filled[shard]))
        filled[shard] += row.n
    places = spark.createDataFrame(before, "virtual_slot int, shard int, _before long")
    in_slot = F.row_number().over(Window.partitionBy("virtual_slot").orderBy(key, size))
    return (slotted.withColumn("_in_slot", in_slot).join(F.broadcast(places), "virtual_slot")
            .withColumn("place", F.col("_before") + F.col("_in_slot") - 1).drop("_before", "_in_slot"))


def _exists(spark: SparkSession, path: str) -> bool:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)
