"""Shards of near-equal bytes through fixed virtual slots.

Records hash into a fixed number of slots. Only the bytes per slot reach the driver, which assigns
slots to shards; the slot map is stored by version. When shards are added or sizes drift, the map is
edited: few slots move, and records never change their slot.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.common import read_documents, store
from logweave.session import new_work_dir

SLOTS = 4096
SHARDS = 16


def with_slot(df: DataFrame, key_cols: list[str], slots: int = SLOTS) -> DataFrame:
    """Add `virtual_slot`: a hash of the key columns, fixed for ever. NULL keys hash like values."""
    return df.withColumn("virtual_slot", F.expr(f"int(pmod(xxhash64({', '.join(f'`{c}`' for c in key_cols)}), {slots}))"))


def slot_sizes(df: DataFrame, size_col: str) -> dict[int, int]:
    """Bytes per slot: at most as many rows as there are slots, whatever the number of records."""
    rows = df.groupBy("virtual_slot").agg(F.sum(size_col).alias("b")).collect()
    return {r["virtual_slot"]: r["b"] for r in rows}


def first_map(sizes: dict[int, int], shards: int, slots: int = SLOTS) -> dict[int, int]:
    """Largest slot first, each to the shard with the fewest bytes so far. Every slot gets a shard."""
    heap = [(0, s) for s in range(shards)]
    slot_map = {}
    for slot in sorted(range(slots), key=lambda k: (-sizes.get(k, 0), k)):
        load, shard = heapq.heappop(heap)
        slot_map[slot] = shard
        heapq.heappush(heap, (load + sizes.get(slot, 0), shard))
    return slot_map


def edit_map(slot_map: dict[int, int], sizes: dict[int, int], shards: int) -> dict[int, int]:
    """The next version of a map: move slots from the fullest shard to the emptiest while that helps.

    New shards start empty and fill from the others; slots that need not move stay where they are.
    """
    new = dict(slot_map)
    load = [0] * shards
    held: list[list[int]] = [[] for _ in range(shards)]
    for slot, shard in sorted(new.items()):
        load[shard] += sizes.get(slot, 0)
        held[shard].append(slot)
    while True:
        full, empty = max(range(shards), key=lambda s: load[s]), min(range(shards), key=lambda s: load[s])
        gap = load[full] - load[empty]
        movable = [k for k in held[full] if 0 < sizes.get(k, 0) < gap]
        if not movable:
            return new
        slot = min(movable, key=lambda k: (abs(gap - 2 * sizes[k]), k))
        held[full].remove(slot)
        held[empty].append(slot)
        load[full] -= sizes[slot]
        load[empty] += sizes[slot]
        new[slot] = empty


def store_map(spark: SparkSession, folder: str, version: int, slot_map: dict[int, int]) -> DataFrame:
    """Write one version of the map under <folder>/version=<n>; older versions stay readable."""
    path = f"{folder}/version={version}"
    rows = sorted(slot_map.items())
    spark.createDataFrame(rows, "virtual_slot int, shard int").coalesce(1).write.parquet(path)
    return spark.read.parquet(path)


def place(df: DataFrame, slot_map: DataFrame, order_cols: list[str]) -> DataFrame:
    """Add `shard` and `slot`, the record's place in its shard (0, 1, ... without gaps).

    Records are ranked inside their virtual slot and shifted by the records of the shard's earlier
    slots, so no shard is ever sorted in one task.
    """
    counts = df.groupBy("virtual_slot").agg(F.count("*").alias("n")).join(F.broadcast(slot_map), "virtual_slot")
    starts = counts.selectExpr(
        "virtual_slot", "shard",
        "sum(n) OVER (PARTITION BY shard ORDER BY virtual_slot) - n AS first_place")
    order = ", ".join(f"`{c}`" for c in order_cols)
    return df.join(F.broadcast(starts), "virtual_slot").withColumn("slot", F.expr(
        f"first_place + row_number() OVER (PARTITION BY virtual_slot ORDER BY {order}) - 1")).drop("first_place")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put every document into one of 16 shards of near-equal bytes.

    A record's size is its text's UTF-8 bytes plus 1; a NULL text has none and counts as 1. Rows that
    agree in id and text share a slot, and an empty table gives an empty result.
    """
    docs = read_documents(spark, data_dir).selectExpr(
        "doc_id", "coalesce(octet_length(text), 0) + 1L AS size",
        "crc32(cast(coalesce(text, '') AS binary)) AS text_crc32")
    sized = store(with_slot(docs, ["doc_id", "size", "text_crc32"]), "shards")
    slot_map = store_map(spark, new_work_dir(spark, "slot-map"), 1, first_map(slot_sizes(sized, "size"), SHARDS))
    return place(sized, slot_map, ["doc_id", "text_crc32"]).selectExpr(
        "doc_id", "size", "text_crc32", "'bytes' AS law", "shard", "slot", "cast(null AS int) AS grown_shard", "virtual_slot")
