"""Stock rules on the test tables: write-offs and the season window."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shelfline.operators import stock
from shelfline.plans.workspace import Workspace


def test_write_offs_zero_the_candidates_and_a_second_pass_is_empty(spark, data_dir):
    ws = Workspace(spark, f"{data_dir}/sf0.01")
    candidates = ws.ghost_candidates.select("division", "store", "item_group")
    assert candidates.count() > 0
    after = ws.after_write_offs()
    # stock after write-offs equals stock recomputed from every fact with them appended
    full = Workspace(spark, tables=ws.t, adjustments=after.adjustments, staging=False).on_hand
    assert after.on_hand.exceptAll(full).count() == 0 and full.exceptAll(after.on_hand).count() == 0
    written_off = after.on_hand.join(candidates, ["division", "store", "item_group"], "left_semi")
    assert written_off.filter(F.col("on_hand") != 0).count() == 0
    assert after.ghost_candidates.count() == 0


def test_season_window_modes(spark):
    t = 2024
    rows = []
    for kind in ("sale", "Invoice"):
        for season in ("AY", "SS", "FW"):
            for ty in (t - 1, t):
                for ts in ("SS", "FW"):
                    rows.append((kind, "d", 1, dt.date(2024, 6, 1), "c", 1, season, ty, ts))
    facts = spark.createDataFrame(
        rows, "kind string, division string, store bigint, date date, code string, qty bigint, "
              "season string, transition_year int, transition_season string")
    deliveries = spark.createDataFrame([("d", dt.date(2024, 6, 1))], "division string, date date")
    expected = {
        "FW_Season": {("Invoice", "FW", t, "FW"), ("sale", "FW", t, "FW"), ("sale", "SS", t, "FW")},
        "SS_Season": {("Invoice", "SS", t, "SS"), ("sale", "SS", t, "SS"), ("sale", "FW", t, "SS")},
        "Rolling_SS_FW": {(k, s, t, s) for k in ("sale", "Invoice") for s in ("SS", "FW")},
        "Rolling_FW_SS": {(k, "SS", t, "SS") for k in ("sale", "Invoice")}
        | {(k, "FW", t - 1, "FW") for k in ("sale", "Invoice")},
    }
    for mode, allowed in expected.items():
        settings = spark.createDataFrame([("d", mode, t, 0)],
                                         "division string, season_mode string, transition_year int, ay_time int")
        out = stock.season_window(facts, deliveries, settings).collect()
        counted = {(r.kind, r.season, r.transition_year, r.transition_season)
                   for r in out if r.counts and r.season != "AY"}
        assert counted == allowed, mode
        assert all(r.counts for r in out if r.season == "AY")


def test_look_back_starts_on_first_of_january(spark):
    facts = spark.createDataFrame(
        [("Invoice", "d", 1, dt.date(2022, 12, 31), "c", 1, "AY", 2024, "SS"),
         ("Invoice", "d", 1, dt.date(2023, 1, 1), "c", 1, "AY", 2024, "SS")],
        "kind string, division string, store bigint, date date, code string, qty bigint, "
        "season string, transition_year int, transition_season string")
    deliveries = spark.createDataFrame([("d", dt.date(2024, 3, 1))], "division string, date date")
    settings = spark.createDataFrame([("d", "SS_Season", 2024, 1)],
                                     "division string, season_mode string, transition_year int, ay_time int")
    got = sorted((r.date, r.counts) for r in stock.season_window(facts, deliveries, settings).collect())
    assert got == [(dt.date(2022, 12, 31), False), (dt.date(2023, 1, 1), True)]


def test_last_dates_come_with_the_stock(spark):
    day = dt.date
    facts = spark.createDataFrame(
        [("Invoice", 1, day(2024, 2, 1), 9, True), ("Credit Memo", 1, day(2024, 3, 1), -2, False), ("sale", 1, day(2024, 2, 5), 4, True),
         ("sale", 1, day(2024, 5, 5), 1, False), ("Invoice", None, day(2024, 2, 1), 3, True)],
        "kind string, store bigint, date date, qty bigint, counts boolean").selectExpr("*", "'d' division", "'G' item_group", "'Dress' category")
    catalog = spark.createDataFrame([("G", 2, "AY", "Carded")], "item_group string, case_size int, season string, display_size string")
    none = spark.createDataFrame([], "division string, store bigint, item_group string, qty bigint")
    found = stock.on_hand(facts, none, catalog, dated=True)
    assert {(r.store, r.on_hand, r.last_sale, r.last_delivery) for r in found.collect()} == {
        (1, 5, day(2024, 5, 5), day(2024, 3, 1)), (None, 3, None, None)}
    assert sorted(map(str, stock.on_hand(facts, none, catalog).collect())) == sorted(
        map(str, found.select(*stock.ON_HAND_COLUMNS).collect()))


def test_stock_is_aged_without_reading_the_sales_again(spark, data_dir):
    aged = Workspace(spark, f"{data_dir}/sf0.001").inventory_age
    assert aged.count() > 0 and not [file for file in aged.inputFiles() if "/sales_fact/" in file]
