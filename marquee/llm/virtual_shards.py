"""Even shards through fixed virtual slots.

Records are hashed into a fixed number of slots, far more than there are shards.
Only the slot-to-shard map says where a slot lives, so growing or evening out the
shards edits the map and moves whole slots; no record is hashed anew. The map is
a small table with a version, one row per slot, whatever the size of the corpus.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Slots of a corpus. The number never changes once records are placed.
SLOTS = 16_384
MAP_SCHEMA = "virtual_slot int, shard int, n_bytes long, n_rows long, first_place long"


def with_slots(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """``(doc_id, size, text_crc32, virtual_slot)`` of every document.

    The size is the text's UTF-8 bytes and 8 for the id; a null text has none. A null id has a slot, too.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(
        "doc_id",
        (F.octet_length(text) + F.lit(8)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.pmod(F.xxhash64("doc_id"), F.lit(slots)).cast("int").alias("virtual_slot"))


def slot_loads(slotted: DataFrame) -> dict[int, tuple[int, int]]:
    """Bytes and rows per slot; at most one entry for each of the fixed slots."""
    rows = slotted.groupBy("virtual_slot").agg(F.sum("size").alias("b"), F.count(F.lit(1)).alias("n")).collect()
    return {r.virtual_slot: (r.b, r.n) for r in rows}


def rebalance(homes: dict[int, int], sizes: dict[int, int], shards: int, slack: float = 0.0005) -> dict[int, int]:
    """Edit a slot-to-shard map until the shards' bytes are near equal.

    Slots without a home, or whose shard is gone, go largest first to the emptiest
    shard. Then slots move from the fullest to the emptiest shard as long as a move
    narrows their gap and the gap exceeds ``slack`` of a shard.
    """
    placed = {s: h for s, h in homes.items() if s in sizes and h < shards}
    held: list[list[int]] = [[] for _ in range(shards)]
    total = [0] * shards
    for slot, home in placed.items():
        held[home].append(slot)
        total[home] += sizes[slot]
    emptiest = [(b, h) for h, b in enumerate(total)]
    heapq.heapify(emptiest)
    for slot in sorted(sizes.keys() - placed.keys(), key=lambda s: (-sizes[s], s)):
        load, home = heapq.heappop(emptiest)
        placed[slot] = home
        held[home].append(slot)
        total[home] = load + sizes[slot]
        heapq.heappush(emptiest, (total[home], home))
    for _ in range(4 * len(sizes)):
        low, high = min(range(shards), key=total.__getitem__), max(range(shards), key=total.__getitem__)
        gap = total[high] - total[low]
        fits = [s for s in held[high] if 0 < sizes[s] < gap]
        if gap <= slack * sum(total) / shards or not fits:
            break
        slot = min(fits, key=lambda s: (abs(gap - 2 * sizes[s]), s))
        held[high].remove(slot)
        held[low].append(slot)
        placed[slot] = low
        total[high] -= sizes[slot]
        total[low] += sizes[slot]
    return placed


def save_map(spark: SparkSession, path: str, version: int, homes: dict[int, int],
             loads: dict[int, tuple[int, int]]) -> None:
    """Store a version of the map; earlier versions stay readable beside it."""
    rows, place = [], {}
    for slot in sorted(homes, key=lambda s: (homes[s], s)):
        n_bytes, n_rows = loads[slot]
        first = place.get(homes[slot], 0)
        rows.append((slot, homes[slot], n_bytes, n_rows, first))
        place[homes[slot]] = first + n_rows
    spark.createDataFrame(rows, MAP_SCHEMA).coalesce(1).write.parquet(f"{path}/version={version}")


def load_map(spark: SparkSession, path: str, version: int) -> DataFrame:
    return spark.read.schema(MAP_SCHEMA).parquet(f"{path}/version={version}")


def assign(slotted: DataFrame, slot_map: DataFrame) -> DataFrame:
    """Add ``shard`` and the gapless place ``slot`` within the shard.

    The map has one row per fixed slot, which bounds what is broadcast. Places are
    numbered within each virtual slot, so no task sorts a whole shard. Repeated
    rows get places of their own.
    """
    within = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    return (slotted.withColumn("_at", F.row_number().over(within) - 1)
            .join(F.broadcast(slot_map.select("virtual_slot", "shard", "first_place")), "virtual_slot")
            .withColumn("slot", F.col("first_place") + F.col("_at")))
