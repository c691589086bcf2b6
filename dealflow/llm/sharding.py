"""Shards of nearly equal size by a minimax contiguous partition.

Equal texts form atomic groups. A hash of the text puts the groups in order and
gathers them into cells, at most ``CELLS`` of them whatever the table's size.
Over the ordered cell sizes, a binary search finds the smallest capacity for
which a greedy pass fills no more than the wanted number of shards; the cuts
are made under that capacity, each shard taking its fair share of what is left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealflow.llm.tables import saved

#: Cells of the hash order (16 bits), and parts of a shard in which rows are numbered.
CELLS, SLOT_PARTS = 1 << 16, 4096


def shards_needed(sizes: list[int], capacity: int) -> int:
    """Shards that a greedy pass over ``sizes`` fills, none above ``capacity``."""
    n, load = 1, 0
    for size in sizes:
        if load + size > capacity:
            n, load = n + 1, 0
        load += size
    return n


def smallest_capacity(sizes: list[int], n_shards: int) -> int:
    low = max([*sizes, -(-sum(sizes) // n_shards)])
    high = low + max([*sizes, 0])
    while low < high:
        middle = (low + high) // 2
        if shards_needed(sizes, middle) <= n_shards:
            high = middle
        else:
            low = middle + 1
    return low


def cut(sizes: list[int], n_shards: int) -> list[int]:
    """Positions in ``sizes`` at which the second and later shards begin."""
    capacity = smallest_capacity(sizes, n_shards)
    # needed[i]: shards that the sizes from i on need at this capacity.
    needed, end, load = [0] * (len(sizes) + 1), len(sizes), 0
    for i in range(len(sizes) - 1, -1, -1):
        load += sizes[i]
        while load > capacity:
            end -= 1
            load -= sizes[end]
        needed[i] = 1 + needed[end]
    cuts, load, left = [], 0, sum(sizes)
    for i, size in enumerate(sizes):
        shards_left = n_shards - len(cuts)
        share = left / shards_left
        fair = load + size / 2 > share and needed[i] <= shards_left - 1
        if i and shards_left > 1 and load and (load + size > capacity or fair):
            cuts.append(i)
            left -= load
            load = 0
        load += size
    return cuts


def balanced_shards(docs: DataFrame, n_shards: int = 8) -> DataFrame:
    """Put every row of ``docs`` (doc_id, text) into one of ``n_shards`` shards.

    A row weighs the UTF-8 bytes of its text plus one; null weighs one. Rows
    with equal texts share a shard, a null text counting as empty, so a group
    of copies larger than a fair share makes its shard that large. Returns
    doc_id, size, text_crc32, shard and slot, which numbers the rows of a shard
    from 0 without gaps, in no set order. Repeated rows are numbered
    one by one. An empty table gives an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = saved(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.shiftrightunsigned(F.xxhash64(text), 48).cast("int").alias("cell"),
    ), "shard-rows")
    cells = sorted((r["cell"], r["size"]) for r in rows.groupBy("cell").agg(F.sum("size").alias("size")).collect())
    begins = [cells[i][0] for i in cut([size for _, size in cells], n_shards)]
    shard = F.size(F.filter(F.array(*map(F.lit, begins)).cast("array<int>"), lambda first: first <= F.col("cell")))
    placed = rows.select("doc_id", "size", "text_crc32", shard.alias("shard"),
                         F.pmod(F.xxhash64("doc_id"), F.lit(SLOT_PARTS)).alias("part"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = placed.groupBy("shard", "part").count().select(
        "shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32")
    # The broadcast side has n_shards * SLOT_PARTS rows at most.
    return placed.withColumn("nth", F.row_number().over(within)).join(F.broadcast(firsts), ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("nth") - 1).alias("slot"))
