"""Shards of nearly equal size that keep equal texts together.

Training readers finish together only if their shards weigh the same.  Documents are
grouped by a hash of their text into a fixed number of bundles, so equal texts always
share one.  The ordered bundle sizes are cut into contiguous shards: a binary search finds
the smallest capacity with which a greedy pass needs no more shards than there are.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.running import running_start
from shelfline.session import new_stage_root, stage

# Bundles are what the driver plans with: their number is fixed, whatever the corpus.
BUNDLES = 1 << 16
# Bytes that storing a row takes besides its text.
ROW_BYTES = 16


def shards_needed(ends: np.ndarray, capacity: int, most: int) -> int:
    """Shards that a greedy pass fills, up to ``most`` + 1; ``ends`` are running totals from 0."""
    at, used = 0, 0
    while at < len(ends) - 1 and used <= most:
        at = int(np.searchsorted(ends, ends[at] + capacity, "right")) - 1
        used += 1
    return used


def smallest_capacity(sizes: np.ndarray, shards: int) -> int:
    """The least capacity with which contiguous runs of ``sizes`` fit into ``shards``."""
    ends = np.concatenate([[0], np.cumsum(sizes)])
    low, high = max(int(sizes.max()), -(-int(ends[-1]) // shards)), int(ends[-1])
    while low < high:
        middle = (low + high) // 2
        if shards_needed(ends, middle, shards) <= shards:
            high = middle
        else:
            low = middle + 1
    return low


def cut_evenly(sizes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each size: contiguous, none above the smallest capacity, else as even as can be.

    A greedy pass at that capacity would leave its last shards light.  So each cut goes
    where the rest divides evenly, as far as the capacity allows on both sides.
    """
    capacity = smallest_capacity(sizes, shards)
    ends = np.concatenate([[0], np.cumsum(sizes)])
    earliest = [len(sizes)]  # earliest[k]: from here on, k shards hold the rest
    for _ in range(shards):
        earliest.append(int(np.searchsorted(ends, ends[earliest[-1]] - capacity)))
    cuts = [0]
    for left in range(shards - 1, 0, -1):
        at = ends[cuts[-1]]
        goal = at + (ends[-1] - at) / (left + 1)
        cut = int(np.searchsorted(ends, goal))
        if cut and goal - ends[cut - 1] < ends[min(cut, len(ends) - 1)] - goal:
            cut -= 1
        cut = min(cut, int(np.searchsorted(ends, at + capacity, "right")) - 1)
        cuts.append(max(cut, earliest[left], cuts[-1]))
    return np.searchsorted(cuts, np.arange(len(sizes)), "right") - 1


def plan_shards(sizes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each bundle.  One larger than an even share of the rest gets its own."""
    plan = np.zeros(len(sizes), dtype=np.int64)
    heaviest, alone, rest = np.argsort(-sizes, kind="stable"), 0, int(sizes.sum())
    while alone < min(shards - 1, len(sizes)) and int(sizes[heaviest[alone]]) * (shards - alone) > rest:
        plan[heaviest[alone]] = alone
        rest -= int(sizes[heaviest[alone]])
        alone += 1
    others = np.sort(heaviest[alone:])
    if len(others):
        plan[others] = alone + cut_evenly(sizes[others], shards - alone)
    return plan


def shard(docs: DataFrame, shards: int = 40) -> DataFrame:
    """Doc_id, size, text_crc32, shard and slot of every document.

    Size is the text's UTF-8 bytes plus 16.  Slots number each shard's rows from 0
    without gaps.  A null text has no bytes and a checksum of 0; null texts stay together like
    equal ones.  Repeated rows each get a slot.  If one text outweighs an even share, its
    shard is that much larger and the others share the rest evenly.
    """
    spark = docs.sparkSession
    measured = stage(docs.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES).cast("long").alias("size"),
        F.coalesce(F.crc32("text"), F.lit(0)).cast("long").alias("text_crc32"),
        F.pmod(F.xxhash64("text"), F.lit(BUNDLES)).cast("int").alias("bundle")), f"{new_stage_root(spark)}/measured")
    sums = measured.groupBy("bundle").agg(F.sum("size").alias("size")).toPandas().sort_values("bundle")
    plan = plan_shards(sums["size"].to_numpy(dtype=np.int64), shards) if len(sums) else []
    rows = [(int(b), int(s)) for b, s in zip(sums["bundle"], plan)]
    planned = F.broadcast(spark.createDataFrame(rows, "bundle int, shard int"))  # at most BUNDLES rows
    placed = measured.join(planned, "bundle").drop("bundle")
    return running_start(placed, "shard", ["doc_id", "text_crc32", "size"], F.lit(1), "slot", parts=256)
