"""Stock and racks month by month, on a few rows with hand-computed results."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from uuid import uuid4

from shelfline.operators import history
from shelfline.sources.sheets import LAYOUT_COLUMNS


def test_stock_rolls_over_months_without_movement(spark):
    moves = spark.createDataFrame([
        ("Invoice", "north", 1, date(2024, 1, 9), "TEE", 24), ("sale", "north", 1, date(2024, 1, 31), "TEE", 30),
        ("Credit Memo", "north", 1, date(2024, 4, 2), "TEE", -4), ("sale", "north", 2, date(2024, 4, 2), "TEE", 1),
    ], "kind string, division string, store long, date date, item_group string, qty long")
    fixes = spark.createDataFrame([("north", 1, "TEE", date(2024, 4, 30), 7), ("north", 1, "GONE", date(2024, 2, 1), 3)],
                                  "division string, store long, item_group string, effective_date date, qty long")
    got = {tuple(r) for r in history.stock_by_month(moves, fixes).collect()}
    assert got == {
        ("north", 1, "TEE", date(2024, 1, 1), 0, 24, 0, 30, 0, -6),
        ("north", 1, "TEE", date(2024, 4, 1), -6, 0, -4, 0, 7, -3),
        ("north", 2, "TEE", date(2024, 4, 1), 0, 0, 0, 1, 0, -1),
        ("north", 1, "GONE", date(2024, 2, 1), 0, 0, 0, 0, 3, 3),
    }


def test_sales_per_case_use_the_racks_of_the_month(spark):
    sold = spark.createDataFrame([
        ("north", 1, date(2024, 1, 5), "A", 2, Decimal("10.00")), ("north", 1, date(2024, 3, 5), "A", 1, None),
        ("north", 1, date(2024, 3, 5), "unknown", 9, Decimal("9.00")),
    ], "division string, store long, date date, code string, qty long, sales decimal(18,2)")
    catalog = spark.createDataFrame([("A", "Carded")], "code string, display_size string")
    racks = spark.createDataFrame([
        (7, date(2023, 11, 15), "north", 1, "small", "ACTIVE"), (7, date(2024, 2, 29), "north", 1, "small", "INACTIVE"),
        (8, date(2024, 3, 31), "north", 1, "small", "ACTIVE"), (9, date(2024, 1, 1), "north", 1, "no layout", "ACTIVE"),
    ], "store_program_id long, date_updated date, division string, store long, program_id string, activity string")
    sizes = {name: Decimal(0) for name in LAYOUT_COLUMNS} | {"cd_ay": Decimal(2), "cd_sn": Decimal(1)}
    layouts = spark.createDataFrame([("small", *sizes.values())],
                                    "program_id string, " + ", ".join(f"{n} decimal(18,2)" for n in sizes))
    got = {r["month"].month: (r["space"], r["units"], r["sales"], r["sales_per_case"])
           for r in history.rack_productivity(sold, catalog, racks, layouts).collect()}
    assert got == {1: (3, 2, 10, Decimal("3.333333")), 3: (3, 1, 0, 0)}  # in February the rack ended on the last day
