"""Historical sales files: judged one by one, stored whole, each once."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from shelfline.plans import jobs


def test_loads_in_any_order_store_the_same(spark, data_dir, tmp_path):
    history = spark.read.parquet(f"{data_dir}/sf0.01/sales_history.parquet")
    half = F.pmod(F.hash("source_file"), F.lit(2)) == 0
    parts, whole = str(tmp_path / "parts"), str(tmp_path / "whole")
    accounts = [jobs.load_history(spark, history.filter(part), parts) for part in (half, ~half)]
    again = jobs.load_history(spark, history, parts)
    once = jobs.load_history(spark, history, whole)
    assert sorted(again.collect()) == sorted(once.collect()) == sorted(accounts[0].union(accounts[1]).collect())
    stored, wanted = jobs.read_sales(spark, parts), jobs.read_sales(spark, whole)
    assert stored.exceptAll(wanted).count() == 0 and wanted.exceptAll(stored).count() == 0
    # Equal rows are separate sales, so all rows of the accepted files are there.
    good = once.filter("accepted").agg(F.sum("file_rows"), F.sum("added_units"), F.sum("added_sales")).first()
    assert tuple(stored.agg(F.count("*"), F.sum("qty"), F.sum("sales")).first()) == tuple(good)


def test_a_foreign_row_refuses_its_file(spark, data_dir, tmp_path):
    history = spark.read.parquet(f"{data_dir}/sf0.001/sales_history.parquet")
    row = history.first().asDict()
    rows = [row | {"source_file": "a", "division": "East", "target_division": "East", "qty": 2, "sales": None}] * 2 + [
        row | {"source_file": "b", "division": d, "target_division": "East", "qty": 2, "sales": Decimal(3)} for d in ("East", "east", "West")]
    store = str(tmp_path / "store")
    got = {tuple(r) for r in jobs.load_history(spark, spark.createDataFrame(rows, history.schema), store).collect()}
    assert got == {("a", 2, 0, True, 4, Decimal(0)), ("b", 3, 2, False, 0, Decimal(0))}
    assert [r.sales for r in jobs.read_sales(spark, store).collect()] == [None, None]
    assert spark.read.parquet(f"{store}/_reports/*/history_refused").first().foreign_divisions == "West,east"
