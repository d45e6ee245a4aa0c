"""Exports that divisions share: routing, refusal and replay."""

from __future__ import annotations

from shelfline.operators import banners
from shelfline.plans import jobs


def test_lines_go_to_the_division_of_the_first_rule(spark):
    rules = spark.createDataFrame([
        (1, "twin", "renumber", 5, 5, 105, None), (2, "twin", "route", 100, 109, None, "north"),
        (3, "twin", "route", 100, 199, None, "south"), (4, "twin", "route", 900, 900, None, "closed"),
    ], "rule_id long, feed string, kind string, low long, high long, new_store long, division string")
    # Made-up lines: good ones, a separator, a repeated line, and lines that are refused.
    lines = spark.createDataFrame([
        ("twin", "f", 1, 5, "12345678901", "01/31/2024", 2, 3.0), ("twin", "f", 1, 5, "12345678901", "01/31/2024", 2, 3.0),
        ("twin", "f", 2, 150, " 12345678901 ", "1/2/2024", -1, None), ("twin", "f", 3, None, "----", "----", None, None),
        ("twin", "f", 4, 150, "12345678901", "01/31/2024", 0, 3.0), ("twin", "f", 5, 150, "12345678901", "31/01/2024", 1, 3.0),
        ("twin", "f", 6, 150, "1234567890", "01/31/2024", 1, 3.0), ("twin", "f", 7, 900, "12345678901", "01/31/2024", 1, 3.0),
        ("twin", "f", 8, 150, "12345678901", "01/31/2024", None, 3.0), ("other", "f", 9, 150, "12345678901", "01/31/2024", 1, 3.0),
    ], "feed string, source_file string, line_no int, store long, upc string, sold_on string, qty_sold long, amount_sold double")
    settings = spark.createDataFrame([("north",), ("south",)], "division string")
    got = {r["line_no"]: (r["division"], r["new_store"], r["reason"])
           for r in banners.counted_lines(lines, rules, settings).collect()}
    assert got == {
        1: ("north", 105, None), 2: ("south", 150, None), 3: (None, None, "division"), 5: ("south", 150, "date"),
        6: ("south", 150, "upc_length"), 7: ("closed", 900, "division"), 8: ("south", 150, "no_units"),
        9: (None, 150, "division"),
    }


def test_loading_the_same_exports_again_changes_nothing(spark, data_dir, tmp_path):
    folder, store = f"{data_dir}/sf0.001", str(tmp_path / "store")
    batch = jobs.load_banners(spark, folder, store)
    first = jobs.read_table(spark, store, "sales").select(*batch.columns)
    assert first.count() == batch.count() > 0
    assert batch.groupBy("division", "store", "date", "upc11").count().filter("count > 1").isEmpty()
    jobs.load_banners(spark, folder, store)
    again = jobs.read_table(spark, store, "sales").select(*batch.columns)
    assert first.exceptAll(again).isEmpty() and again.exceptAll(first).isEmpty()
    assert jobs.read_table(spark, store, "loaded_weeks").count() > 0
