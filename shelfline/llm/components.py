"""Connected components of graphs of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.session import new_stage_root, stage


def components(edges: DataFrame) -> DataFrame:
    """Node and component (the smallest node it is connected to) of every node of ``edges`` (a, b).

    Alternates two steps until nothing changes: every node links its larger neighbours, and then
    its smaller ones, to the smallest node it knows.  Each round is written to shared
    storage.  Nodes are numbers; edges from a node to itself or with a null end are ignored.
    """
    root = new_stage_root(edges.sparkSession)
    links = edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    seen, turn = None, 0
    while True:
        links = stage(links, f"{root}/round-{turn}")
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen:
            return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
                    .union(links.select("b", "b").distinct()))
        seen, turn = state, turn + 1
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        up = both.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = up.groupBy("a").agg(F.min("b").alias("low"))
        down = up.join(lowest, "a")
        links = (down.select(F.col("b").alias("a"), F.col("low").alias("b")).filter("a <> b")
                 .union(lowest.select("a", "low")).distinct())
