"""Store routing for feeds that mix divisions or number stores their own way.

Some retailer feeds cover two divisions at once, telling them apart only by
store number ranges, and a few stores report under an old number.  Routing
is data, not code: a renumbering table (division, store, new_store) and a
range table (division, low, high, target), both small and broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def route_stores(lines: DataFrame, renumber: DataFrame, ranges: DataFrame,
                 renumber_lines: bool = True) -> DataFrame:
    """Add ``routed_store`` and ``routed_division`` to lines with (division, store).

    Renumbering applies first (when ``renumber_lines``; deliveries keep their
    numbers), then the first range of the line's division that holds the
    (renumbered) store names its target division.  Lines matching no rule
    keep their division and store.
    """
    rn = F.broadcast(renumber.select(F.col("division").alias("_rd"), F.col("store").alias("_rs"),
                                     F.col("new_store").cast("bigint").alias("_new")))
    rg = F.broadcast(ranges.select(F.col("division").alias("_gd"), F.col("low").alias("_lo"),
                                   F.col("high").alias("_hi"), F.col("target").alias("_target")))
    out = lines
    if renumber_lines:
        out = (out.join(rn, (F.col("division") == F.col("_rd")) & (F.col("store") == F.col("_rs")), "left")
               .withColumn("routed_store", F.coalesce("_new", F.col("store").cast("bigint")))
               .drop("_rd", "_rs", "_new"))
    else:
        out = out.withColumn("routed_store", F.col("store").cast("bigint"))
    hit = ((F.col("division") == F.col("_gd"))
           & F.col("routed_store").between(F.col("_lo"), F.col("_hi")))
    targets = (out.select("division", "routed_store").distinct()
               .join(rg, hit, "inner")
               .groupBy("division", "routed_store")
               .agg(F.min_by("_target", F.struct("_lo", "_hi")).alias("_to")))
    return (out.join(targets, ["division", "routed_store"], "left")
            .withColumn("routed_division", F.coalesce("_to", "division")).drop("_to"))
