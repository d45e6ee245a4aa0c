"""Retailer exports in four raw layouts, loaded into sales per store, day and UPC.

Each function takes the raw lines of any number of files (``source_file``, ``line_no``, ``division_label`` and the
layout's own columns; see ``sources.layouts``) and returns rows of ``COLUMNS``, one per key.  What a single line gives
away can refuse its whole file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions import division_key
from shelfline.operators import facts
from shelfline.sources import layouts

KEY = ("layout", "division", "store", "date", "upc11")
COLUMNS = KEY + ("sales", "qty")
SLASHED = "[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}"


def _summed(layout: str, rows: DataFrame, sales: str = "net_amount", qty: str = "units") -> DataFrame:
    return (rows.groupBy(F.lit(layout).alias("layout"), "division", F.col("store").cast("bigint").alias("store"), "date",
                         F.col("upc").alias("upc11"))
            .agg(F.sum(sales).cast("decimal(18,2)").alias("sales"), F.sum(qty).cast("bigint").alias("qty")))


def dated_by_header(lines: DataFrame) -> DataFrame:
    """The lines below the headers, with ``header_date``: the month/day/year date that their file's first header names.

    Header lines have a text in ``header``.  A file without a date in its header gives lines without one.
    """
    headers = lines.filter("header is not null").groupBy("source_file").agg(F.min_by("header", "line_no").alias("_text"))
    named = F.try_to_date(F.regexp_extract("_text", SLASHED, 0), "M/d/yyyy")
    return lines.filter("header is null").join(headers.select("source_file", named.alias("header_date")), "source_file", "left")


def refused_makers(lines: DataFrame, vendor: str) -> DataFrame:
    """Files with a line of another maker, and the makers they name."""
    return (lines.filter(~F.col("manufacturer").eqNullSafe(F.lit(vendor))).groupBy("source_file")
            .agg(F.array_sort(F.collect_set(F.coalesce("manufacturer", F.lit("null")))).alias("makers")))


def week_sales(lines: DataFrame, vendor: str, fiscal_days: DataFrame) -> DataFrame:
    """Exports by retailer week, dated on its last day.  Files with a line of another maker are refused."""
    own = lines.join(refused_makers(lines, vendor), "source_file", "left_anti")
    return _summed("week", layouts.fiscal_week(own, fiscal_days).withColumnRenamed("day", "date"))


def _with_division(lines: DataFrame) -> DataFrame:
    return lines.withColumn("division", division_key(F.col("division_label")))


def wide_sales(lines: DataFrame) -> DataFrame:
    """Exports with a column per day, dated by the last day of the week in their header."""
    dated = layouts.daily_wide(_with_division(dated_by_header(lines)), keep=("division",))
    return _summed("wide", dated.withColumnRenamed("day", "date"))


def banner_sales(lines: DataFrame) -> DataFrame:
    """Daily exports dated by the banner above their lines."""
    dated = layouts.banner_dated(_with_division(dated_by_header(lines)), "header_date", keep=("division",))
    return _summed("banner", dated.withColumnRenamed("day", "date"))


def _starts_the_year(origin: Column, end: Column) -> Column:
    return F.coalesce(origin == F.make_date(F.year(end), F.lit(1), F.lit(1)), F.lit(False))


def range_files(lines: DataFrame, fiscal_days: DataFrame) -> DataFrame:
    """Exports of totals since 1 January: their division, the vendor's week that they end in, and whether they start then."""
    weeks = F.broadcast(fiscal_days.select(F.col("date").alias("end"), F.col("vendor_year").cast("int").alias("end_year"),
                                           F.col("vendor_week").cast("int").alias("end_week")))
    files = lines.groupBy("source_file").agg(F.min("range_label").alias("label"), F.min("division_label").alias("division_label"))
    day = lambda part: F.try_to_date(F.trim(F.get(F.split("label", "-"), F.lit(part))), "MM.dd.yy")
    return (_with_division(files).withColumn("origin", day(0)).withColumn("end", day(1)).join(weeks, "end", "left")
            .withColumn("origin_ok", _starts_the_year(F.col("origin"), F.col("end"))))


def range_sales(lines: DataFrame, fiscal_days: DataFrame) -> DataFrame:
    """Exports of totals since 1 January, each less the one before it, dated on the last day of its week.

    Files that don't start on 1 January are refused.  Pairs of store and UPC whose totals stay the same drop.
    """
    accepted = facts.accepted_snapshots(range_files(lines, fiscal_days))
    weekly = facts.snapshot_weekly_lines(layouts.cumulative_ranged(lines), accepted)
    return _summed("range", weekly.join(facts.week_end_dates(fiscal_days), ["end_year", "end_week"]), "sales", "qty")
