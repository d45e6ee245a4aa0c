"""Rack space per store: what the active racks hold against what is on hand.

A *bucket* is (store, display size, slot), the slot being ``AY`` for
all-year items and ``SN`` for the seasonal ones.  Rack layouts are bounded by
the number of programs, so capacities join by broadcast; stock rows shuffle
once on (division, store).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline.operators.stock import active_capacity
from shelfline.sources.sheets import CAPACITY_COLUMNS, LAYOUT_COLUMNS

# Threshold settings per display size, by allocated capacity 1, 2 and 3.
THRESHOLD_COLUMNS = (
    ("Carded", ("carded_1", "carded_2", "carded_3")),
    ("Long Hanging Top", ("top_1", "top_2", "top_3")),
    ("Long Hanging Dress", ("dress_1", "dress_2", "dress_3")),
)
# Threshold used where no setting applies (pants, or capacity not 1, 2 or >= 3).
DEFAULT_THRESHOLD = 10


def slot_of_season(season: F.Column) -> F.Column:
    return F.when(season == "AY", F.lit("AY")).otherwise(F.lit("SN"))


def active_layouts(assignments: DataFrame, layouts: DataFrame) -> DataFrame:
    """ACTIVE current assignments with their layout (NULL capacities if unknown)."""
    return (assignments.filter(F.col("activity") == "ACTIVE")
            .select("division", "store", "program_id")
            .join(layouts, "program_id", "left"))


def store_program_summary(assignments: DataFrame, layouts: DataFrame, roster: DataFrame) -> DataFrame:
    """Per store with an ACTIVE rack: notes, summed capacities and the program ids."""
    sums = [F.sum(c).cast("decimal(18,2)").alias(c) for c in LAYOUT_COLUMNS]
    per_store = (active_layouts(assignments, layouts)
                 .groupBy("division", "store")
                 .agg(*sums, F.array_join(F.array_sort(F.collect_list("program_id")), ", ").alias("programs")))
    notes = roster.select("division", "store", "notes")
    return (per_store.join(notes, ["division", "store"], "left")
            .select("division", "store", "notes", *LAYOUT_COLUMNS, "programs"))


def bucket_space(stock: DataFrame, assignments: DataFrame, layouts: DataFrame) -> DataFrame:
    """Cases on hand, allocated space and free space per bucket present in stock."""
    cases = (stock.withColumn("slot", slot_of_season(F.col("season")))
             .groupBy("division", "store", "display_size", "slot")
             .agg(F.sum("case_qty").cast("decimal(18,2)").alias("cases")))
    alloc = active_capacity(assignments, layouts)
    return (cases.join(alloc, ["division", "store", "display_size", "slot"], "left")
            .withColumn("allocated", F.coalesce("capacity", F.lit(0)).cast("decimal(18,2)"))
            .withColumn("free", (F.col("allocated") - F.col("cases")).cast("decimal(18,2)"))
            .select("division", "store", "display_size", "slot", "cases", "allocated", "free"))


def store_space(stock: DataFrame, assignments: DataFrame, layouts: DataFrame) -> DataFrame:
    """Free room per store: active total cases minus cases on hand (unrounded)."""
    total = (active_layouts(assignments, layouts).groupBy("division", "store")
             .agg(F.sum("total_cases").cast("decimal(18,2)").alias("total")))
    cases = (stock.groupBy("division", "store")
             .agg(F.sum("case_qty").cast("decimal(18,2)").alias("cases")))
    return (total.join(cases, ["division", "store"], "inner")
            .withColumn("room", (F.col("total") - F.col("cases")).cast("decimal(18,2)"))
            .select("division", "store", "total", "cases", "room"))


def bucket_threshold(settings: DataFrame) -> DataFrame:
    """Threshold table (division, display_size, level, threshold), long form."""
    rows = F.explode(F.array(*[
        F.struct(F.lit(ds).alias("display_size"), F.lit(i + 1).alias("level"),
                 F.col(c).cast("decimal(18,2)").alias("threshold"))
        for ds, cols in THRESHOLD_COLUMNS for i, c in enumerate(cols)]))
    return (settings.select("division", rows.alias("_t"))
            .select("division", "_t.display_size", "_t.level", "_t.threshold"))


def open_buckets(space: DataFrame, settings: DataFrame) -> DataFrame:
    """Buckets with non-negative free space, their threshold and visiting rank.

    threshold = setting for (display size, least(allocated, 3)) when that is
    1, 2 or 3, else 10.  Rank orders a store's buckets by free space
    (descending), then display size and slot.
    """
    level = F.least(F.col("allocated"), F.lit(3))
    thresholds = F.broadcast(bucket_threshold(settings))
    seasons = F.broadcast(settings.select("division", F.col("transition_season").alias("_ts")))
    rows = (space.filter(F.col("free") >= 0)
            .withColumn("level", F.when(level.isin(1, 2, 3), level.cast("int")))
            .join(thresholds, ["division", "display_size", "level"], "left")
            .drop("level")
            .join(seasons, "division", "left"))
    w = Window.partitionBy("division", "store").orderBy(
        F.col("free").desc(), F.col("display_size"), F.col("slot"))
    return (rows
            .withColumn("threshold", F.coalesce("threshold", F.lit(DEFAULT_THRESHOLD)).cast("decimal(18,2)"))
            .withColumn("is_open", F.col("free") >= F.col("threshold"))
            .withColumn("rank", F.row_number().over(w))
            .withColumn("season", F.when(F.col("slot") == "AY", F.lit("AY")).otherwise(F.col("_ts")))
            .select("division", "store", "display_size", "slot", "season", "free", "threshold",
                    "is_open", "rank", "allocated", "cases"))


CAPACITY_NAMES = tuple(c for c, _, _ in CAPACITY_COLUMNS)
