"""Raw exports: headers date their lines, and one line can refuse a file."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from shelfline.operators import raw_exports

DAY = dt.date(2024, 1, 1)


def calendar(spark):
    days = [(DAY + dt.timedelta(days=i), 2024, 1 + (i + 1) // 7, 2023, 48 + (i + 1) // 7) for i in range(-1, 20)]
    return spark.createDataFrame(days, "date date, vendor_year int, vendor_week int, retail_year int, retail_week int")


def test_a_line_of_another_maker_refuses_its_file(spark):
    name = "2023 FISCAL YEAR SALES REPORT FOR THE WEEK 49 ENDING"
    rows = [("a", 1, "Eastport", name, "OWN", 5, "40123400001", 2, Decimal(8)), ("a", 2, "Eastport", name, "OWN", 5, "40123400001", 1, Decimal(4)),
            ("b", 1, "Lakeshore", name, "OWN", 7, "40123400001", 9, Decimal(9)), ("b", 2, "Lakeshore", name, None, 7, "40123400002", 9, Decimal(9))]
    lines = spark.createDataFrame(rows, "source_file string, line_no long, division_label string, week_name string, manufacturer string, "
                                        "store long, upc string, units long, net_amount decimal(14,2)")
    got = [tuple(r) for r in raw_exports.week_sales(lines, "OWN", calendar(spark)).collect()]
    assert got == [("week", "eastport", 5, dt.date(2024, 1, 13), "40123400001", Decimal(12), 3)]
    assert [tuple(r) for r in raw_exports.refused_makers(lines, "OWN").collect()] == [("b", ["null"])]


def test_totals_that_start_late_are_refused_and_others_are_loaded_as_differences(spark):
    first, second, late = "01.01.24 - 01.06.24", "01.01.24 - 01.13.24", "01.08.24 - 01.20.24"
    rows = [("w1", first, 5, "a", 10, 2), ("w1", first, 5, "b", 3, 1), ("w2", second, 5, "a", 7, 1), ("w2", second, 5, "b", 3, 1),
            ("w2", second, 6, "a", 4, 4), ("w3", late, 5, "a", 90, 90)]
    lines = spark.createDataFrame([(*r[:4], Decimal(r[4]), r[5]) for r in rows], "source_file string, range_label string, store long, upc string, "
                                  "sales_ytd decimal(14,2), units_ytd long").selectExpr("*", "1L as line_no", "'EASTPORT-00' as division_label")
    got = {tuple(r)[1:] for r in raw_exports.range_sales(lines, calendar(spark)).collect()}
    week1, week2 = dt.date(2024, 1, 6), dt.date(2024, 1, 13)
    assert got == {("eastport", 5, week1, "a", Decimal(10), 2), ("eastport", 5, week1, "b", Decimal(3), 1),
                   ("eastport", 5, week2, "a", Decimal(-3), -1), ("eastport", 6, week2, "a", Decimal(4), 4)}


def test_banner_lines_take_the_date_of_their_own_file(spark):
    rows = [("a", 1, "SALES OF 1/2/2024", None, None, None, None), ("a", 2, None, 5, "40123400001 TOP", 3, Decimal(9)),
            ("b", 1, "no date", None, None, None, None), ("b", 2, None, 6, "40123400001 TOP", 1, Decimal(2))]
    lines = spark.createDataFrame(rows, "source_file string, line_no long, header string, store long, item string, units long, "
                                        "net_amount decimal(14,2)").selectExpr("*", "'eastport' as division_label")
    got = {tuple(r)[2:] for r in raw_exports.banner_sales(lines).collect()}
    assert got == {(5, dt.date(2024, 1, 2), "40123400001", Decimal(9), 3), (6, None, "40123400001", Decimal(2), 1)}
