"""Sheets sent by people: price list, warehouse report, store roster, rack assignments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline.functions import HOLD_NOTES, code_of_item

# Rack layout capacities: (column, display size, slot).
CAPACITY_COLUMNS = (
    ("cd_ay", "Carded", "AY"),
    ("cd_sn", "Carded", "SN"),
    ("lht_ay", "Long Hanging Top", "AY"),
    ("lht_sn", "Long Hanging Top", "SN"),
    ("lhd_ay", "Long Hanging Dress", "AY"),
    ("lhd_sn", "Long Hanging Dress", "SN"),
    ("lhp_ay", "Long Hanging Pants", "AY"),
    ("lhp_sn", "Long Hanging Pants", "SN"),
)
LAYOUT_COLUMNS = tuple(c for c, _, _ in CAPACITY_COLUMNS) + ("total_cases",)


# ---------------------------------------------------------------- price sheet

def unpivot_price_sheet(price_sheet: DataFrame) -> DataFrame:
    """(division, code, store_price) for every filled price cell.

    The sheet has one ``price_<division>`` column per division; 999.00 marks a
    listed but unapproved item and is kept; blank cells give no row.
    """
    cols = [c for c in price_sheet.columns if c.startswith("price_")]
    if not cols:
        return price_sheet.sparkSession.createDataFrame(
            [], "division string, code string, store_price decimal(18,2)")
    long = price_sheet.select(
        code_of_item(F.col("item")).alias("code"),
        *[F.col(c).cast("decimal(18,2)").alias(c[len("price_"):]) for c in cols]
    ).unpivot("code", [c[len("price_"):] for c in cols], "division", "store_price")
    return (long.filter(F.col("store_price").isNotNull())
            .select("division", "code", "store_price"))


# ---------------------------------------------------------- warehouse report

def parse_warehouse_report(report: DataFrame) -> DataFrame:
    """On-hand units per (report_date, code); headings and blanks drop, repeats add up."""
    return (report.filter(F.col("on_hand").isNotNull())
            .withColumn("code", code_of_item(F.col("label")))
            .groupBy("report_date", "code")
            .agg(F.sum("on_hand").cast("bigint").alias("on_hand")))


def latest_warehouse_stock(parsed: DataFrame) -> DataFrame:
    """Per code the on-hand units of the latest report that lists it."""
    latest = F.max(F.struct("report_date", "on_hand"))
    return (parsed.groupBy("code").agg(latest.alias("_l"))
            .select("code", F.col("_l.on_hand").alias("on_hand"),
                    F.col("_l.report_date").alias("report_date")))


# ---------------------------------------------------------------- store roster

def roster(store_roster: DataFrame) -> DataFrame:
    """One row per (division, store): initial and notes as given, and the hold flag."""
    return (store_roster.dropDuplicates(["division", "store"])
            .select("division", "store", "initial", "notes",
                    F.coalesce(F.col("notes").isin(*HOLD_NOTES), F.lit(False)).alias("on_hold")))


def shipping_holds(store_roster: DataFrame) -> DataFrame:
    """Stores whose note equals a hold note exactly."""
    return (roster(store_roster).filter(F.col("on_hold"))
            .select("division", "store", "notes"))


# ---------------------------------------------------------------- rack layouts

def rack_layouts(layouts: DataFrame) -> DataFrame:
    """One row per program with its eight capacities and the stated total."""
    return (layouts.dropDuplicates(["program_id"])
            .select("program_id", *[F.col(c).cast("decimal(18,2)").alias(c) for c in LAYOUT_COLUMNS]))


def refitted_layouts(layouts: DataFrame, revisions: DataFrame) -> DataFrame:
    """Rack layouts, those of refitted racks replaced by their revisions."""
    return rack_layouts(layouts.join(revisions, "program_id", "left_anti").unionByName(revisions))


def layout_capacities(layouts: DataFrame) -> DataFrame:
    """Capacities in long form: (program_id, display_size, slot, capacity)."""
    stack = F.explode(F.array(*[
        F.struct(F.lit(ds).alias("display_size"), F.lit(slot).alias("slot"),
                 F.col(c).cast("decimal(18,2)").alias("capacity"))
        for c, ds, slot in CAPACITY_COLUMNS]))
    return (layouts.select("program_id", stack.alias("_c"))
            .select("program_id", "_c.display_size", "_c.slot", "_c.capacity"))


# ------------------------------------------------------ rack assignment sheets

def program_identity_moves(sheet: DataFrame) -> DataFrame:
    """Assignment ids seen under more than one (division, store), with first sighting."""
    seen = (sheet.groupBy("store_program_id", "division", "store")
            .agg(F.min("sheet_date").alias("first_seen")))
    w = Window.partitionBy("store_program_id")
    return (seen.withColumn("_n", F.count(F.lit(1)).over(w))
            .filter(F.col("_n") > 1).drop("_n"))


def program_history(sheet: DataFrame) -> DataFrame:
    """Append-only dated history of rack assignments.

    Sheets apply in date order and exact repeats count once.  An id keeps the
    (division, store) it first appeared with; from the first sheet that shows
    it elsewhere on, its rows are left out.  Within one sheet an id with two
    contents takes the greater (program_id, activity).  A history row is
    written at the first appearance and whenever program or activity changes
    (NULL-safe) against the previous sheet's row.
    """
    rows = sheet.select("sheet_date", "division", "store_program_id", "store",
                        "program_id", "activity").distinct()
    origin_w = Window.partitionBy("store_program_id").orderBy("sheet_date", "division", "store")
    first = F.first(F.struct("division", "store")).over(
        origin_w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    moved = ~((F.col("division") == F.col("_origin.division")) & (F.col("store") == F.col("_origin.store")))
    rows = (rows.withColumn("_origin", first)
            .withColumn("_move", F.min(F.when(moved, F.col("sheet_date"))).over(
                Window.partitionBy("store_program_id")))
            .filter(F.col("_move").isNull() | (F.col("sheet_date") < F.col("_move")))
            .drop("_origin", "_move"))
    per_sheet = (rows.groupBy("store_program_id", "sheet_date", "division", "store")
                 .agg(F.max(F.struct("program_id", "activity")).alias("_c"))
                 .select("store_program_id", "sheet_date", "division", "store",
                         "_c.program_id", "_c.activity"))
    w = Window.partitionBy("store_program_id").orderBy("sheet_date")
    prev = F.lag(F.struct("program_id", "activity")).over(w)
    changed = (F.col("_prev").isNull()
               | ~F.col("_prev.program_id").eqNullSafe(F.col("program_id"))
               | ~F.col("_prev.activity").eqNullSafe(F.col("activity")))
    return (per_sheet.withColumn("_prev", prev)
            .filter(changed)
            .select("store_program_id", F.col("sheet_date").alias("date_updated"),
                    "division", "store", "program_id", "activity"))


def current_assignments(history: DataFrame) -> DataFrame:
    """The latest history row per assignment id."""
    latest = F.max(F.struct("date_updated", "division", "store", "program_id", "activity"))
    return (history.groupBy("store_program_id").agg(latest.alias("_l"))
            .select("store_program_id", "_l.division", "_l.store", "_l.program_id",
                    "_l.activity", "_l.date_updated"))
