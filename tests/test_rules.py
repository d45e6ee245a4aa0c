"""Small hand-built cases for the rules that are easy to get wrong."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shelfline.functions import change_ratio, division_key
from shelfline.operators import  routing
from shelfline.sources import scan_feed, sheets, snapshots


def test_shipping_holds_match_exactly(spark):
    roster = spark.createDataFrame(
        [("d", 1, "A", "TEMP HOLD"), ("d", 2, "B", "TEMP HOLD "), ("d", 3, "C", "do not ship"),
         ("d", 4, "D", " CLOSED"), ("d", 5, "E", None), ("d", 6, "F", "CALL INS ONLY, NO DRESSES"),
         ("d", 7, "G", "CLOSED STORE")],
        "division string, store bigint, initial string, notes string")
    held = sorted(r.store for r in sheets.shipping_holds(roster).collect())
    assert held == [1, 4, 6]


def test_latest_version_wins_and_repeats_count_once(spark):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    rows = [("f", 1, 5, Decimal("5.00"), t1), ("f", 1, 5, Decimal("5.00"), t1),
            ("f", 1, 7, Decimal("7.00"), t2), ("f", 2, 3, Decimal("3.00"), t1),
            ("f", 2, 4, Decimal("4.00"), t1)]
    df = spark.createDataFrame(rows, "source_file string, line_no int, units bigint, "
                                     "net_amount decimal(14,2), loaded_at timestamp")
    got = {r.line_no: r.units for r in scan_feed.latest_versions(df).collect()}
    assert got == {1: 7, 2: 4}


def test_division_key_keeps_letters_lower_cased(spark):
    df = spark.createDataFrame([(" Lakeshore ",), ("LAKESHORE-00",), ("12-",), (None,)], "l string")
    got = [r.d for r in df.select(division_key(F.col("l")).alias("d")).collect()]
    assert got == ["lakeshore", "lakeshore", None, None]


def test_change_ratio_rounds_half_up_and_guards(spark):
    df = spark.createDataFrame(
        [(Decimal("105.00"), Decimal("100.00")), (Decimal("-1.00"), Decimal("5.00")),
         (Decimal("3.00"), Decimal("0.00")), (None, Decimal("2.00")),
         (Decimal("1.00"), Decimal("8.00"))], "a decimal(18,2), b decimal(18,2)")
    got = [r.c for r in df.select(change_ratio(F.col("a"), F.col("b")).alias("c")).collect()]
    assert got == [Decimal("0.05"), None, None, None, Decimal("-0.88")]


def test_cumulative_difference_rules(spark):
    cur = spark.createDataFrame(
        [(1, "u1", Decimal("10.00"), 5), (1, "u2", Decimal("4.00"), 2), (2, "u1", Decimal("3.00"), 1)],
        "store bigint, upc string, sales_ytd decimal(18,2), units_ytd bigint")
    prev = spark.createDataFrame(
        [(1, "u1", Decimal("12.00"), 5), (2, "u1", Decimal("3.00"), 1), (3, "u9", Decimal("9.00"), 9)],
        "store bigint, upc string, sales_ytd decimal(18,2), units_ytd bigint")
    got = {(r.store, r.upc): (r.sales, r.units)
           for r in snapshots.cumulative_to_weekly(cur, prev).collect()}
    # a missing previous pair counts from zero, an unchanged pair drops, a
    # pair only in the previous file vanishes, and negative changes stay
    assert got == {(1, "u1"): (Decimal("-2.00"), 0), (1, "u2"): (Decimal("4.00"), 2)}


def test_own_upc_range(spark):
    df = spark.createDataFrame(
        [("f", 1, "40123400000", Decimal("1.00"), 1), ("f", 1, "40123499999", Decimal("1.00"), 1),
         ("f", 1, "40123500000", Decimal("1.00"), 1), ("f", None, "TOTAL", Decimal("3.00"), 3),
         ("f", 1, "4012340000", Decimal("1.00"), 1), ("f", 1, "401234000001", Decimal("1.00"), 1)],
        "source_file string, store bigint, upc string, sales_ytd decimal(16,2), units_ytd bigint")
    got = sorted(r.upc for r in snapshots.filter_own_upc(df).collect())
    assert got == ["40123400000", "40123499999"]


def test_route_stores_renumbers_then_routes(spark):
    lines = spark.createDataFrame([("a", 101), ("a", 130), ("a", 120), ("b", 130)],
                                  "division string, store bigint")
    rn = spark.createDataFrame([("a", 101, 151)], "division string, store bigint, new_store bigint")
    rg = spark.createDataFrame([("a", 100, 129, "a"), ("a", 130, 199, "c")],
                               "division string, low bigint, high bigint, target string")
    got = sorted((r.division, r.store, r.routed_division, r.routed_store)
                 for r in routing.route_stores(lines, rn, rg).collect())
    assert got == [("a", 101, "c", 151), ("a", 120, "a", 120), ("a", 130, "c", 130),
                   ("b", 130, "b", 130)]


def test_unpivot_price_sheet_keeps_999_and_drops_blanks(spark):
    df = spark.createDataFrame(
        [("AB1-AY (SHIRT)", Decimal("4.50"), None), ("AB2-SS (DRESS)", Decimal("999.00"), Decimal("6.00"))],
        "item string, price_north decimal(10,2), price_south decimal(10,2)")
    got = sorted((r.division, r.code, r.store_price) for r in sheets.unpivot_price_sheet(df).collect())
    assert got == [("north", "AB1-AY", Decimal("4.50")), ("north", "AB2-SS", Decimal("999.00")),
                   ("south", "AB2-SS", Decimal("6.00"))]


def test_program_history_records_changes_only(spark):
    d1, d2, d3 = dt.date(2024, 1, 1), dt.date(2024, 3, 1), dt.date(2024, 5, 1)
    sheet = spark.createDataFrame(
        [(d1, "x", 7, 10, "P1", "ACTIVE"), (d1, "x", 7, 10, "P1", "ACTIVE"),
         (d2, "x", 7, 10, "P1", "ACTIVE"), (d3, "x", 7, 10, "P2", "INACTIVE"),
         (d1, "x", 8, 11, "P3", "ACTIVE"), (d2, "x", 8, 12, "P3", "ACTIVE")],
        "sheet_date date, division string, store_program_id bigint, store bigint, "
        "program_id string, activity string")
    got = sorted((r.store_program_id, r.date_updated, r.program_id)
                 for r in sheets.program_history(sheet).collect())
    # id 8 moved to another store on the second sheet: rows from the move on are left out
    assert got == [(7, d1, "P1"), (7, d3, "P2"), (8, d1, "P3")]


def test_pick_matrix_wide_pivots_one_division(spark):
    from shelfline.operators import restock
    orders = spark.createDataFrame(
        [("d", 1, "A1", "G1", 1), ("d", 1, "A1", "G1", 1), ("d", 2, "B2", "G2", 1),
         ("e", 3, "C3", "G1", 1)],
        "division string, store bigint, store_name string, item_group string, cases int")
    got = [(r.store, r.G1, r.G2, r.total)
           for r in restock.pick_matrix_wide(orders, "d", ["G1", "G2"]).collect()]
    assert got == [(1, 2, 0, 2), (2, 0, 1, 1)]


def test_settings_from_key_values(spark):
    from shelfline.sources import settings
    sheet = spark.createDataFrame(
        [("d", "week_lag", "1"), ("d", "ay_time", "2"), ("e", "week_lag", "0")],
        "division string, setting string, value string")
    got = {r.division: (r.week_lag, r.ay_time)
           for r in settings.from_key_values(sheet, ["week_lag", "ay_time"]).collect()}
    assert got == {"d": ("1", "2"), "e": ("0", None)}


def test_retailer_week_lookup_dates_the_week(spark):
    from shelfline.operators import facts
    cal = spark.createDataFrame(
        [(dt.date(2024, 3, 3) + dt.timedelta(days=i), 2024, 10 + i // 7, 2024, 6 + i // 7)
         for i in range(14)],
        "date date, vendor_year int, vendor_week int, retail_year int, retail_week int")
    rows = spark.createDataFrame([(2024, 7), (2024, 9)], "retail_year int, retail_week int")
    got = sorted((r.retail_week, r.date, r.vendor_week)
                 for r in facts.retailer_week_lookup(rows, cal).collect())
    assert got == [(7, dt.date(2024, 3, 16), 11), (9, None, None)]


def test_previous_snapshot_must_follow_the_stored_week(spark):
    from shelfline.operators import facts
    accepted = spark.createDataFrame(
        [("f10", "d", 2024, 10, 9), ("f12", "d", 2024, 12, 10), ("f1", "e", 2024, 1, 0)],
        "source_file string, division string, end_year int, end_week int, prev_week int")
    sales = spark.createDataFrame(
        [("d", 2024, 9, dt.date(2024, 3, 2)), ("d", 2024, 11, dt.date(2024, 3, 16))],
        "division string, store_year int, store_week int, date date")
    got = {r.key: r.detail for r in facts.check_previous_snapshot(accepted, sales).collect()}
    # f12 follows week 10, but week 11 is already stored
    assert got == {"f12": "previous 10 stored 11"}
