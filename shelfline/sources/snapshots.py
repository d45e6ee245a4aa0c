"""Cumulative year-to-date snapshot files.

Some divisions send, every retailer week, one file with sales and units per
(store, UPC) accumulated since week 1 of the year.  ``origin_label`` reads
``YTD FROM yyyyww`` and ``end_label`` reads ``THRU yyyyww``.  Files end with a
total row, may split a (store, UPC) over two lines and carry foreign UPCs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline.functions import division_key, is_eleven_digits
from shelfline.operators.merge import join_by_key

# The vendor's own 11-digit UPC range, inclusive.
OWN_UPC_LOW = 40123400000
OWN_UPC_HIGH = 40123499999


def _year_week(label: F.Column, part: int) -> F.Column:
    text = F.regexp_extract(label, "([0-9]{4})([0-9]{2})", part)
    return F.when(text != F.lit(""), text.try_cast("int"))


def is_own_upc(upc: F.Column) -> F.Column:
    """True for an 11-digit UPC within the vendor's range."""
    return (F.coalesce(is_eleven_digits(upc), F.lit(False))
            & upc.try_cast("bigint").between(OWN_UPC_LOW, OWN_UPC_HIGH))


def filter_own_upc(ytd: DataFrame) -> DataFrame:
    """Snapshot lines whose UPC is the vendor's own; total and foreign lines drop."""
    return (ytd.filter(is_own_upc(F.col("upc")))
            .select("source_file", "store", "upc", "sales_ytd", "units_ytd"))


def snapshot_files(ytd: DataFrame) -> DataFrame:
    """One row per snapshot file with its division, origin and end week.

    ``origin_ok`` says whether the file starts at week 1 of its end year.
    Aggregating to files first keeps the metadata small (one row per file).
    """
    files = (ytd.groupBy("source_file")
             .agg(F.min("division_label").alias("division_label"),
                  F.min("origin_label").alias("origin_label"),
                  F.min("end_label").alias("end_label")))
    return (files
            .withColumn("division", division_key(F.col("division_label")))
            .withColumn("origin_year", _year_week(F.col("origin_label"), 1))
            .withColumn("origin_week", _year_week(F.col("origin_label"), 2))
            .withColumn("end_year", _year_week(F.col("end_label"), 1))
            .withColumn("end_week", _year_week(F.col("end_label"), 2))
            .withColumn("origin_ok", F.coalesce(
                (F.col("origin_year") == F.col("end_year")) & (F.col("origin_week") == 1),
                F.lit(False))))


def new_lines(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Lines of ``batch`` that aren't stored yet.

    The files have no line numbers, so equal lines are told apart by their number within a delivery: a file sent again
    adds nothing, and a file that comes in parts adds up.
    """
    def numbered(lines: DataFrame) -> DataFrame:
        return lines.withColumn("_copy", F.row_number().over(Window.partitionBy(*batch.columns).orderBy(F.lit(1))))

    return join_by_key(numbered(batch), numbered(stored.select(*batch.columns)), [*batch.columns, "_copy"], "left_anti").drop("_copy")


def snapshot_lines(ytd: DataFrame) -> DataFrame:
    """Own-UPC lines of each file, summed per (source_file, store, upc).

    Dealt out by store and UPC, so that the files of a pair can be compared without another shuffle.
    """
    return (ytd.filter(F.col("store").isNotNull() & (F.col("upc") != "TOTAL"))
            .filter(is_own_upc(F.col("upc"))).repartition("store", "upc")
            .groupBy("source_file", "store", "upc")
            .agg(F.sum("sales_ytd").cast("decimal(18,2)").alias("sales_ytd"),
                 F.sum("units_ytd").cast("bigint").alias("units_ytd")))


def cumulative_to_weekly(cur: DataFrame, prev: DataFrame) -> DataFrame:
    """One week's sales per (store, upc): current minus previous snapshot.

    Both inputs are summed snapshot lines (store, upc, sales_ytd, units_ytd).
    A pair missing from ``prev`` counts from zero; pairs only in ``prev``
    vanish; rows where nothing changed drop, negative changes stay.  A left
    join rather than ``lag``, so that a missing file is never bridged.
    """
    p = prev.select("store", "upc", F.col("sales_ytd").alias("_ps"), F.col("units_ytd").alias("_pu"))
    return (cur.join(p, ["store", "upc"], "left")
            .select("store", "upc",
                    (F.col("sales_ytd") - F.coalesce(F.col("_ps"), F.lit(0))).cast("decimal(18,2)").alias("sales"),
                    (F.col("units_ytd") - F.coalesce(F.col("_pu"), F.lit(0))).cast("bigint").alias("units"))
            .filter((F.col("sales") != 0) | (F.col("units") != 0)))
