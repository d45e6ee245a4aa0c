"""The weekly load writes versioned tables; replaying it changes nothing."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from shelfline.operators import facts
from shelfline.plans import jobs
from shelfline.plans import queries as q
from shelfline.sources import snapshots
from shelfline.sources.tables import RAW_TABLES


def test_load_then_replay(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    store = str(tmp_path / "store")
    first = jobs.load_week(spark, root, store, "2024-12-29")
    inserted = {r.table: r.n for r in first.groupBy("table").agg(F.sum("insert").alias("n")).collect()}
    assert inserted["sales"] > 0 and inserted["deliveries"] > 0 and inserted["items"] > 0
    sales = jobs.read_table(spark, store, "sales")
    want = q.load_scan_sales(spark, root).unionByName(q.load_ytd_snapshot_sales(spark, root))
    assert sales.select(*want.columns).exceptAll(want).count() == 0
    second = jobs.load_week(spark, root, store, "2024-12-29")
    changed = second.filter((F.col("insert") > 0) | (F.col("update") > 0)).collect()
    assert not changed, changed
    assert jobs.latest_version(spark, store, "sales") == 0  # nothing changed, so nothing was written

    # One more line (made up for the test) touches one month of one division.
    folder = str(tmp_path / "next")
    for name in RAW_TABLES:
        rows = spark.read.parquet(f"{root}/{name}.parquet")
        if name == "scan_feed":
            sold = sales.join(rows.filter("feed = 'daily_scan'").select(F.col("upc").alias("upc11")).distinct(), "upc11").first()
            label = F.lit(sold.division)
            rows = rows.limit(1).withColumns({"source_file": F.lit("late"), "line_no": F.lit(1), "division_label": label, "store": F.lit(sold.store).cast("long"),
                                              "day": F.lit(sold.date), "upc": F.lit(sold.upc11), "units": F.lit(7).cast("long")})
        rows.write.parquet(f"{folder}/{name}.parquet")
    third = jobs.load_week(spark, folder, store, "2024-12-29")
    assert third.filter("table = 'sales'").agg(F.sum("insert"), F.sum("update")).first() == (0, 1)
    written = spark.read.parquet(f"{store}/sales/v=1").select("division", "month").distinct().collect()
    assert [tuple(r) for r in written] == [(sold.division, sold.date.replace(day=1))]
    after = jobs.read_table(spark, store, "sales")
    assert after.count() == want.count() and after.agg(F.sum("qty")).first()[0] == want.agg(F.sum("qty")).first()[0] + 7


def test_a_month_that_loses_its_rows_is_empty(spark, tmp_path):
    fact = "division string, store long, date date, upc11 string, qty long"
    rows = [("north", 1, date(2024, 1, 5), "a", 1), ("north", 1, date(2024, 2, 5), "a", 2), (None, 1, None, "a", 3)]
    run = jobs.Load(spark, str(tmp_path))
    run.merge("sales", spark.createDataFrame(rows, fact), complete=True)
    left = run.merge("sales", spark.createDataFrame(rows[1:], fact), complete=True)
    assert sorted(map(tuple, left.collect()), key=str) == sorted(rows[1:], key=str)
    back = run.merge("sales", spark.createDataFrame(rows[:1], fact))
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_snapshots_after_a_gap_wait_for_the_missing_file(spark, data_dir, tmp_path):
    root, store = f"{data_dir}/sf0.001", str(tmp_path / "store")
    files = facts.accepted_snapshots(snapshots.snapshot_files(spark.read.parquet(f"{root}/ytd_snapshots.parquet")))
    missing = files.filter("end_year = 2023 and end_week = 3 and prev_week = 2").orderBy("division").first()
    folder = str(tmp_path / "gap")
    for name in RAW_TABLES:
        rows = spark.read.parquet(f"{root}/{name}.parquet")
        if name == "ytd_snapshots":
            rows = rows.filter(F.col("source_file") != missing.source_file)
        rows.write.parquet(f"{folder}/{name}.parquet")
    year = f"division = '{missing.division}' and store_year = 2023"

    jobs.load_week(spark, folder, store, "2024-12-29", hold_gaps=True)
    held = spark.read.parquet(f"{store}/_reports/*/snapshot_held").filter(f"division = '{missing.division}' and end_year = 2023")
    assert held.count() == files.filter(f"division = '{missing.division}' and end_year = 2023 and end_week > 3").count() > 0
    assert held.agg(F.min("missing_week")).first()[0] == 3
    assert jobs.read_table(spark, store, "sales").filter(year).agg(F.max("store_week")).first()[0] <= 2
    jobs.load_week(spark, root, store, "2024-12-29", hold_gaps=True)
    stored = jobs.read_table(spark, store, "sales").filter(year)
    want = q.load_ytd_snapshot_sales(spark, root).filter(year)
    first_gap = files.filter(f"division = '{missing.division}' and end_year = 2023 and end_week > prev_week + 1").agg(F.min("prev_week")).first()[0]
    if first_gap is not None:
        want = want.filter(F.col("store_week") <= first_gap)
    assert stored.select(*want.columns).exceptAll(want).count() == 0 and want.exceptAll(stored.select(*want.columns)).count() == 0


def test_reports_of_the_whole_week_come_from_stored_tables(spark, data_dir, tmp_path):
    root, store = f"{data_dir}/sf0.001", str(tmp_path / "store")
    rows = {(r.report, r.part, r.division): r.rows for r in q.weekly_cycle(spark, root, store).collect()}
    from_raw = {("chain", r.part, r.division): r.rows for r in q.chain_report_run(spark, root).collect()}
    assert from_raw and {k: v for k, v in rows.items() if k[0] == "chain"} == from_raw
    assert {k[0] for k in rows} == {"internal", "partner", "chain"} and any(k[1] == "restock_orders" for k in rows)

def test_three_loads_equal_one(spark, data_dir, tmp_path):
    """Lines that come late, restated lines, and snapshots that come in parts and build on earlier loads; then all again."""
    root, store = f"{data_dir}/sf0.001", str(tmp_path / "store")
    part = {"scan_feed": F.pmod(F.hash("loaded_at"), F.lit(3)), "ledger_lines": F.pmod(F.hash("source_file"), F.lit(3)),
            "ytd_snapshots": F.when(F.col("end_label") < "THRU 202330", F.pmod(F.hash("store", "upc"), F.lit(3)))
                              .when(F.col("end_label") < "THRU 202420", F.pmod(F.hash("store", "upc"), F.lit(2)) + 1).otherwise(2),
            "banner_feed": F.pmod(F.hash("line_no"), F.lit(3)),
            "warehouse_report": F.when(F.col("report_date") < "2024-01-01", 2).otherwise(0),
            "program_sheet": F.when(F.col("sheet_date") < "2023-07-01", 0).when(F.col("sheet_date") < "2024-03-01", 1).otherwise(2)}
    for week in range(3):
        folder = str(tmp_path / f"week{week}")
        for name in RAW_TABLES:
            rows = spark.read.parquet(f"{root}/{name}.parquet")
            rows.filter(part.get(name, F.lit(week)) == week).write.parquet(f"{folder}/{name}.parquet")
        jobs.load_week(spark, folder, store, "2024-12-29")
        jobs.load_banners(spark, folder, store)
    counts = jobs.load_week(spark, root, store, "2024-12-29")
    assert counts.filter("table in ('sales', 'deliveries', 'warehouse_stock') and (insert > 0 or update > 0)").count() == 0
    shared = q.load_banner_sales(spark, root)
    whole = {"sales": q.load_scan_sales(spark, root).unionByName(q.load_ytd_snapshot_sales(spark, root)).unionByName(shared),
             "banner_sales": shared, "warehouse_stock": q.load_warehouse_report(spark, root),
             "deliveries": q.load_delivery_ledger(spark, root)}
    for table, want in whole.items():
        got = jobs.read_table(spark, store, table).select(*want.columns)
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0, table
    history = q.load_program_sheet(spark, root)
    stored = jobs.read_table(spark, store, "program_history")
    assert stored.count() == history.count()
