"""Large feeds are sorted and shuffled no more often than their facts need."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from shelfline.operators import facts, sales
from shelfline.plans.jobs import Load
from shelfline.plans.workspace import Workspace
from shelfline.sources import scan_feed
from shelfline.sources.tables import Tables

LINES = "source_file string, line_no long, division string, store long, day date, upc11 string, net_amount decimal(14,2), units long, store_year int, store_week int, reason string"


@pytest.fixture
def static_plans(spark):
    """Joins as for tables too large to broadcast, planned before anything runs."""
    changed = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_versions_of_lines_are_ranked_after_the_shuffle_only(spark):
    feed = spark.createDataFrame([("a", 1, 2, "2024-01-02"), ("a", 1, 3, "2024-01-03"), ("a", 2, 5, "2024-01-02"), ("a", 2, 5, "2024-01-02")],
                                 "source_file string, line_no long, units long, loaded_at string").withColumn("net_amount", F.lit(1))
    latest = scan_feed.latest_versions(feed)
    assert "WindowGroupLimit" not in plan(latest)
    assert sorted((r.line_no, r.units) for r in latest.collect()) == [(1, 3), (2, 5)]


def test_versions_of_lines_are_sorted_by_numbers_first(spark, static_plans):
    feed = spark.createDataFrame([], "source_file string, line_no long, units long, loaded_at string, net_amount int")
    assert re.search(r"Sort \[_w\d+#\d+L ASC NULLS FIRST, line_no", plan(scan_feed.latest_versions(feed)))


def test_lines_of_one_file_differ_in_the_first_sort_key(spark, static_plans):
    feed = spark.createDataFrame([], "source_file string, line_no long, units long, loaded_at string, net_amount int")
    assert re.search(r"xxhash64\(source_file#\d+, line_no#\d+L", plan(scan_feed.latest_versions(feed)))


def test_codes_are_attached_without_sorting_the_sales(spark, static_plans):
    rows = spark.createDataFrame([("d", 1, "40123401243"), ("d", 2, "40123401243"), ("d", 2, "9")], "division string, store long, upc11 string")
    parsed = spark.createDataFrame([("d", 1, "B", "401234012430", "2024-01-02"), ("d", 1, "A", "401234012431", "2024-01-01")],
                                   "division string, store long, code string, upc string, date string")
    coded = facts.attach_codes(rows, parsed, spark.createDataFrame([("40123401243", "C")], "upc11 string, code string"))
    assert "SortMergeJoin" not in plan(coded)
    assert sorted((r.store, r.code, r.code_source) for r in coded.filter("code is not null").collect()) == [(1, "B", "delivery"), (2, "C", "catalog")]


def test_refused_lines_are_found_in_one_pass(spark, static_plans):
    lines = spark.createDataFrame([(1, "u", None), (2, "v", None), (3, "w", None), (4, "u", "division")], "line_no long, upc11 string, reason string")
    lines = lines.selectExpr("'f' source_file", "line_no", "'D' division_label", "'d' division", "1L store", "date'2024-01-02' day", "upc11 upc",
                             "upc11", "1 net_amount", "1L units", "'x' loaded_at", "reason")
    parsed = spark.createDataFrame([("d", 1, "B", "v", "2024-01-02")], "division string, store long, code string, upc string, date string")
    refused = facts.scan_quarantine(scan_feed.latest_versions(lines), parsed, spark.createDataFrame([("u", "C")], "upc11 string, code string"))
    assert len(re.findall(r"[-+] Window ", plan(refused))) == 1
    assert sorted((r.line_no, r.reason) for r in refused.collect()) == [(3, "no_code"), (4, "division")]


def test_a_stored_month_is_not_scattered_over_files(spark, tmp_path):
    rows = spark.range(0, 400, 1, 8).selectExpr(
        "concat('d', id % 2) division", "id store", "date_add(date'2024-01-01', cast(id % 60 as int)) date", "'u' upc11", "1L qty")
    stored = Load(spark, str(tmp_path)).merge("sales", rows)
    assert sorted(stored.collect()) == sorted(rows.collect())
    months = {file.parent for file in tmp_path.rglob("*.parquet")}
    assert len(months) == 4 == len([*tmp_path.rglob("*.parquet")])


def test_sales_lines_are_shuffled_once(spark, static_plans):
    lines = spark.createDataFrame([], LINES)
    parsed = spark.createDataFrame([], "division string, store long, code string, upc string, date date")
    settings = spark.createDataFrame([], "division string, transition_year int, transition_season string")
    days = spark.createDataFrame([], "date date, vendor_year int, vendor_week int")
    catalog = spark.createDataFrame([], "upc11 string, code string")
    # One shuffle of the lines, one of the deliveries and one of the catalog.
    assert plan(facts.scan_sales(lines, parsed, catalog, settings, days)).count("Exchange hashpartitioning") == 3


def test_snapshots_are_compared_without_a_join_of_their_lines(spark, static_plans):
    lines = spark.createDataFrame([("w1", 1, "u", 5, 1), ("w2", 1, "u", 9, 2), ("w1", 1, "v", 4, 1), ("w3", 1, "v", 6, 3), ("w3", 1, "u", 9, 2)],
                                  "source_file string, store long, upc string, sales_ytd int, units_ytd int")
    files = spark.createDataFrame([("w2", "d", 2024, 2, "w1", 1), ("w3", "d", 2024, 3, "w2", 2)],
                                  "source_file string, division string, end_year int, end_week int, prev_file string, prev_week int")
    weekly = facts.snapshot_weekly_lines(lines, files)
    assert sorted((r.source_file, r.upc, int(r.sales), r.qty) for r in weekly.collect()) == [("w2", "u", 4, 1), ("w3", "v", 6, 3)]
    assert "Window" in plan(weekly) and plan(weekly).count("SortMergeJoin") == 1  # of the file list with itself


def test_the_ledger_is_parsed_once_for_all_facts(spark):
    lines = spark.createDataFrame([("f", 1, "Invoice", "1/2/2024", "7", "401234-012430 / #1 TOP", "Coast:CO15", "A1-AY (TOP)", 3),
                                   ("f", 2, "Invoice", "1/2/2024", "7", "401234-01243 / #1 TOP", "Coast:CO15", "A1-AY (TOP)", 3)],
                                  "source_file string, line_no long, txn_type string, txn_date string, num string, memo string, name string, item string, qty int")
    settings = spark.createDataFrame([("coastal", "Coast")], "division string, ledger_alias string")
    parsed = Workspace(spark, tables=Tables(spark, "", {"ledger_lines": lines, "division_settings": settings})).parsed_ledger
    assert "regexp" not in plan(parsed)
    assert [(r.division, r.store, r.upc, r.code, r.qty) for r in parsed.collect()] == [("coastal", 15, "401234012430", "A1-AY", 3)]


def test_reporting_weeks_are_found_in_one_pass_without_sorting_sales(spark, static_plans):
    rows = spark.createDataFrame([("d", 2023, 52, 2023, "2023-12-30"), ("d", 2024, 1, 2024, "2024-01-06"), ("d", 2024, 3, 2024, "2024-01-20"),
                                  ("d", 2024, 3, 2024, "2024-01-19"), ("e", 2023, 9, 2024, "2024-01-05")],
                                 "division string, store_year int, store_week int, vendor_year int, date string").withColumn("date", F.to_date("date"))
    context = sales.reporting_context(rows, spark.createDataFrame([("d", 1), ("e", None)], "division string, week_lag int"))
    assert sorted(map(tuple, context.collect())) == [("d", 2024, 2, 2), ("e", 2024, None, 0)]
    by_week = r"HashAggregate\(keys=\[division#\d+, store_year#\d+, store_week#\d+\], functions=\[partial_max\(vendor_year"
    assert re.search(by_week, plan(context))
