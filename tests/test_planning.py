"""Sell-through, forecasts and repaired UPCs on small rows worked out by hand."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from shelfline.operators import forecast, repairs, sell_through
from shelfline.plans import jobs
from shelfline.plans import queries as q

MOVES = "kind string, division string, store long, date date, item_group string, qty long"


def day(n: int) -> date:
    return date(2024, 1, 1) + timedelta(days=n)


def test_units_leave_in_the_order_they_came(spark):
    moves = spark.createDataFrame([
        ("Invoice", "north", 1, day(0), "TEE", 10), ("sale", "north", 1, day(1), "TEE", 4), ("Invoice", "north", 1, day(2), "TEE", 5),
        ("Credit Memo", "north", 1, day(3), "TEE", -6), ("sale", "north", 1, day(4), "TEE", -3), ("sale", "north", 1, day(5), "TEE", 5),
        ("sale", "north", 2, day(0), "TEE", 9), ("Invoice", "north", 2, day(1), "TEE", 3),  # sold before they came
        ("Invoice", "north", 3, day(0), "TEE", None), ("Invoice", "north", None, day(0), "TEE", 5), ("Invoice", "north", 1, None, "TEE", 5),
        ("Invoice", "north", 4, day(0), None, 2),
    ], MOVES)
    got = {tuple(r) for r in sell_through.sell_through(moves).collect()}
    assert got == {("north", 1, "TEE", day(0), 10, 10, 0, day(3), 3), ("north", 1, "TEE", day(2), 5, 2, 3, None, None),
                   ("north", 2, "TEE", day(1), 3, 3, 0, day(1), 0), ("north", 4, None, day(0), 2, 0, 2, None, None)}
    assert sell_through.sell_through(moves.limit(0)).count() == 0


def test_forecast_follows_steady_and_shifted_sales(spark):
    cutoff = date(2024, 12, 1)
    rows = [("sale", "north", 1, cutoff - timedelta(weeks=w), "steady", 8) for w in range(-3, 80)]
    rows += [("sale", "south", 1, cutoff - timedelta(weeks=w), "fallen", 2 if w < 40 else 50) for w in range(-3, 80)]
    rows += [("sale", "north", 1, cutoff - timedelta(weeks=3), "returned", -5), ("sale", "north", 1, cutoff, "new", 5),
             ("sale", "north", 1, cutoff - timedelta(days=365), "gone", 5), ("Invoice", "north", 1, day(9), "steady", 500)]
    made = forecast.forecast_units(spark.createDataFrame(rows, MOVES), "2024-12-01").collect()
    got = {(r.item_group, r.week): (r.forecast, r.actual) for r in made}
    weeks = [cutoff + timedelta(weeks=n) for n in range(4)]
    assert sorted(got) == sorted((g, w) for g in ("steady", "fallen", "returned") for w in weeks)
    assert all(got["steady", w] == (8, 8) and got["returned", w] == (0, 0) for w in weeks)
    assert all(2 <= got["fallen", w][0] < 5 for w in weeks)  # the plain average of the year is 13
    earlier = [r for r in rows if r[3] < cutoff]
    assert {(r.item_group, r.week): r.forecast for r in forecast.forecast_units(spark.createDataFrame(earlier, MOVES), "2024-12-01").collect()} \
        == {k: v[0] for k, v in got.items()}


def test_forecast_is_not_worse_than_last_years_average(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    facts = q.enrich_facts(spark, folder).filter("kind = 'sale' and date >= date'2023-12-03' and date < date'2024-12-01'")
    plain = facts.groupBy("division", "item_group").agg(F.greatest(F.lit(0), F.sum("qty") / 52).alias("plain"))
    both = q.forecast_units(spark, folder).join(plain, ["division", "item_group"])
    error = both.agg(F.sum(F.pow(F.col("forecast") - F.col("actual"), 2)), F.sum(F.pow(F.col("plain") - F.col("actual"), 2))).first()
    print("squared error", error)
    assert 0 < error[0] <= 1.05 * error[1]


def test_only_one_fitting_upc_repairs_a_line(spark):
    lines = spark.createDataFrame([
        ("north", "401234000017", 2, "3.00", "upc_length"), ("north", "401234000017", -1, None, "upc_length"),
        ("north", "0123400002", 1, None, "upc_length"), ("north", "1234567890", 1, "1.00", "upc_length"), ("north", "", 1, "1.00", "upc_length"),
        ("north", "40123400001", 9, "9.00", None), (None, "401234000017", 9, "9.00", "division"),
    ], "division string, upc string, units long, net_amount string, reason string").withColumn(
        "net_amount", F.col("net_amount").cast("decimal(14,2)")).withColumn("upc11", F.trim("upc"))
    catalog = spark.createDataFrame([("401234000017", "40123400001"), ("x", "40123400002"), ("y", "11234567890"), ("z", "21234567890"),
                                     (None, None)], "upc string, upc11 string")
    got = {tuple(r) for r in repairs.upc_repairs(lines, catalog).collect()}
    assert got == {("north", "401234000017", "40123400001", 2, 1, Decimal("3.00")), ("north", "0123400002", "40123400002", 1, 1, None),
                   ("north", "1234567890", None, 1, 1, Decimal("1.00")), ("north", "", None, 1, 1, Decimal("1.00"))}


def test_repaired_lines_load_as_if_sent_right(spark, data_dir, tmp_path):
    folder, store = f"{data_dir}/sf0.001", str(tmp_path / "store")
    found = jobs.load_repaired(spark, folder, store).filter("upc11 is not null").collect()
    assert found
    right = {(r.division, r.sent_upc): r.upc11 for r in found}
    plain, stored = q.load_scan_sales(spark, folder), jobs.read_table(spark, store, "sales")
    assert stored.agg(F.sum("qty")).first()[0] == plain.agg(F.sum("qty")).first()[0] + sum(r.units for r in found)
    moved = {(r.division, r.upc11) for r in stored.select(*plain.columns).exceptAll(plain).collect()}
    assert moved == {(division, upc) for (division, _), upc in right.items()}
    jobs.load_repaired(spark, folder, store)
    assert jobs.latest_version(spark, store, "sales") == 0  # nothing changed, so nothing was written
