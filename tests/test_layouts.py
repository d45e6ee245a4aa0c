"""Retailer layouts normalise into the shared line and snapshot shapes."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from shelfline.sources import layouts


def test_daily_wide_sums_the_week_and_blanks_on_a_blank_day(spark):
    cols = ["store", "upc"] + [f"units_{i}" for i in range(1, 8)] + [f"sales_{i}" for i in range(1, 8)]
    full = [101, "40123400001"] + [1] * 7 + [Decimal("2.00")] * 7
    blank = [102, "40123400002"] + [1, None, 1, 1, 1, 1, 1] + [Decimal("2.00")] * 7
    total = [None, "TOTAL"] + [2] * 7 + [Decimal("4.00")] * 7
    schema = ("store bigint, upc string, " + ", ".join(f"units_{i} bigint" for i in range(1, 8)) + ", "
              + ", ".join(f"sales_{i} decimal(14,2)" for i in range(1, 8)))
    df = spark.createDataFrame([full, blank, total], schema).selectExpr(
        *cols, "DATE'2024-03-09' AS header_date")
    got = {r.store: (r.day, r.units, r.net_amount) for r in layouts.daily_wide(df).collect()}
    assert got == {101: (dt.date(2024, 3, 9), 7, Decimal("14.00")),
                   102: (dt.date(2024, 3, 9), None, Decimal("14.00"))}


def test_fiscal_week_reads_year_and_week_from_the_name(spark):
    cal = spark.createDataFrame(
        [(dt.date(2024, 3, 3) + dt.timedelta(days=i), 2024, 6 + i // 7) for i in range(14)],
        "date date, retail_year int, retail_week int")
    # made-up week names in the retailer's wording
    df = spark.createDataFrame(
        [("LAKESHORE-00", "2024 FISCAL YEAR SALES REPORT FOR THE WEEK 07 ENDING", 101, " 40123400001",
          3, Decimal("9.00"))],
        "division_label string, week_name string, store bigint, upc string, units bigint, "
        "net_amount decimal(14,2)")
    r = layouts.fiscal_week(df, cal).collect()[0]
    assert (r.division, r.store_year, r.store_week, r.day, r.upc) == (
        "lakeshore", 2024, 7, dt.date(2024, 3, 16), "40123400001")


def test_cumulative_ranged_sums_split_lines_and_parses_the_range(spark):
    df = spark.createDataFrame(
        [("f1", "01.01.24 - 03.09.24", 101, "40123400001", Decimal("5.00"), 2),
         ("f1", "01.01.24 - 03.09.24", 101, "40123400001", Decimal("1.50"), 1),
         ("f1", "01.01.24 - 03.09.24", None, "TOTAL", Decimal("6.50"), 3)],
        "source_file string, range_label string, store bigint, upc string, sales_ytd decimal(16,2), "
        "units_ytd bigint")
    rows = layouts.cumulative_ranged(df).collect()
    assert [(r.store, r.origin, r.end, r.sales_ytd, r.units_ytd) for r in rows] == [
        (101, dt.date(2024, 1, 1), dt.date(2024, 3, 9), Decimal("6.50"), 3)]


def test_check_manufacturer_reports_every_foreign_line(spark):
    # made-up vendor names
    df = spark.createDataFrame(
        [("f", 1, "LAKESHORE", "ACME APPAREL"), ("f", 2, "LAKESHORE", "OTHER CO"),
         ("f", 3, "LAKESHORE", None)],
        "source_file string, line_no int, division_label string, manufacturer string")
    got = sorted(r.key for r in layouts.check_manufacturer(df, "ACME APPAREL").collect())
    assert got == ["f:2", "f:3"]


def test_banner_dated_takes_the_upc_from_the_item(spark):
    df = spark.createDataFrame(
        [(101, "40123400001 KNIT TOP S", 2, Decimal("8.00")), (None, "TOTAL", 2, Decimal("8.00"))],
        "store bigint, item string, units bigint, net_amount decimal(14,2)")
    rows = layouts.banner_dated(df.selectExpr("*", "DATE'2024-05-04' AS banner_date")).collect()
    assert [(r.store, r.upc, r.day) for r in rows] == [(101, "40123400001", dt.date(2024, 5, 4))]
