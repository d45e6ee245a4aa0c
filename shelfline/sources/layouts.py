"""Retailer feed layouts normalised into the scan-line and snapshot shapes.

Each retailer sends its own layout.  These functions turn one layout, read
as a DataFrame (from CSV, Parquet or a sheet export), into the shared shape
the loaders take, so a new feed is a new ``DataFrame -> DataFrame`` function
used with ``df.transform`` rather than a branch in the loaders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions import division_key

DAYS = 7


def _all_or_null(cols: list[str]) -> F.Column:
    """Sum of the columns, NULL when any one of them is blank (NULL + x is NULL)."""
    total = F.lit(0)
    for c in cols:
        total = total + F.col(c)
    return total


def daily_wide(df: DataFrame, header_date: F.Column | str = "header_date", keep: tuple[str, ...] = ()) -> DataFrame:
    """A week per row with seven daily unit and sales columns, to one line per row.

    Input: ``store``, ``upc``, ``units_1`` .. ``units_7`` and ``sales_1`` ..
    ``sales_7`` (Sunday first) and ``header_date``, the date that the file's
    header names, joined onto its rows.  A blank day makes the
    week's sum blank; the file's total row (no store, or upc ``TOTAL``) drops.
    The line bears the header's date as it is.  Columns in ``keep`` stay.
    """
    dated = F.col(header_date) if isinstance(header_date, str) else header_date
    units = _all_or_null([f"units_{i}" for i in range(1, DAYS + 1)])
    sales = _all_or_null([f"sales_{i}" for i in range(1, DAYS + 1)])
    return (df.filter(F.col("store").isNotNull() & ~F.upper(F.trim("upc")).eqNullSafe("TOTAL"))
            .select(*keep, "store", F.trim("upc").alias("upc"),
                    dated.alias("day"),
                    units.cast("bigint").alias("units"),
                    sales.cast("decimal(14,2)").alias("net_amount")))


def fiscal_week(df: DataFrame, retail_calendar: DataFrame) -> DataFrame:
    """A feed labelled by fiscal week name, dated through the retailer calendar.

    Input: ``division_label``, ``week_name``, ``store``, ``upc``, ``units``,
    ``net_amount``.  The year is the first word of ``week_name``; the week is
    the first run of digits from its ninth word on.  The division is the
    label's letters, lower-cased.  Each line is dated on the last day of that
    retailer week (``retail_calendar``: date, retail_year, retail_week; one
    row per day, so it is broadcast).
    """
    words = F.split(F.trim(F.col("week_name")), r"\s+")
    tail = F.array_join(F.slice(words, F.lit(9), F.greatest(F.size(words) - 8, F.lit(0))), " ")
    week_ends = F.broadcast(retail_calendar.groupBy("retail_year", "retail_week")
                            .agg(F.max("date").alias("day")))
    return (df.select(division_key(F.col("division_label")).alias("division"),
                      words.getItem(0).try_cast("int").alias("retail_year"),
                      F.regexp_extract(tail, "[0-9]+", 0).try_cast("int").alias("retail_week"),
                      "store", F.trim("upc").alias("upc"), "units", "net_amount")
            .join(week_ends, ["retail_year", "retail_week"], "left")
            .select("division", "store", "upc", "day", F.col("retail_year").alias("store_year"),
                    F.col("retail_week").alias("store_week"), "units", "net_amount"))


def cumulative_ranged(df: DataFrame) -> DataFrame:
    """A cumulative snapshot dated by a ``MM.dd.yy - MM.dd.yy`` label, summed per store and UPC.

    Input: ``source_file``, ``range_label``, ``store``, ``upc``, ``sales_ytd``,
    ``units_ytd``.  Repeated (store, upc) lines of one file add up; lines
    without a store drop.  ``origin`` and ``end`` are the two dates of the
    label.
    """
    return (df.filter(F.col("store").isNotNull()).withColumn("upc", F.trim("upc"))
            .repartition("store", "upc")  # serves the comparison of a pair's files too
            .groupBy("source_file", "store", "upc")
            .agg(F.first("range_label").alias("_label"),
                 F.sum("sales_ytd").cast("decimal(18,2)").alias("sales_ytd"),
                 F.sum("units_ytd").cast("bigint").alias("units_ytd"))
            .withColumn("_parts", F.split(F.col("_label"), r"\s*-\s*"))
            .select("source_file", "store", "upc",
                    F.try_to_date(F.trim(F.col("_parts").getItem(0)), "MM.dd.yy").alias("origin"),
                    F.try_to_date(F.trim(F.col("_parts").getItem(1)), "MM.dd.yy").alias("end"),
                    "sales_ytd", "units_ytd"))


def check_manufacturer(df: DataFrame, vendor: str, column: str = "manufacturer") -> DataFrame:
    """Lines of a multi-vendor feed that do not carry the vendor's name.

    Violation rows (division, check, key, detail); every line is tested, not
    only the first.
    """
    key = F.concat_ws(":", F.col("source_file"), F.col("line_no").cast("string"))
    return (df.filter(~F.col(column).eqNullSafe(F.lit(vendor)))
            .select(division_key(F.col("division_label")).alias("division"),
                    F.lit("manufacturer").alias("check"), key.alias("key"),
                    F.col(column).alias("detail")))


def banner_dated(df: DataFrame, banner_date: F.Column | str = "banner_date", keep: tuple[str, ...] = ()) -> DataFrame:
    """A feed dated by its banner, with the UPC leading the item text.

    Input: ``store``, ``item`` (the 11-digit UPC, then a description),
    ``units``, ``net_amount`` and the date read from the file's banner
    (``banner_date``, joined onto its rows).  Rows without a store drop.  Columns in ``keep`` stay.
    """
    day = F.col(banner_date) if isinstance(banner_date, str) else banner_date
    return (df.filter(F.col("store").isNotNull())
            .select(*keep, "store", F.substring(F.trim(F.col("item")), 1, 11).alias("upc"),
                    day.alias("day"), F.col("units").cast("bigint").alias("units"),
                    F.col("net_amount").cast("decimal(14,2)").alias("net_amount")))
