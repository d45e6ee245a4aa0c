"""The weekly load: raw exports in, versioned tables out.

``load_week`` reads one folder of raw tables and folds it into the stored
tables below ``store``.  Each stored table lives in numbered version folders
(``<store>/<table>/v=<n>``); a load merges the batch by key and writes the next
version, so a merge never overwrites the files it reads and a failed load leaves
the previous version intact.  Fact tables are partitioned by division and month:
a version holds only the months that changed, the others stay where they are, and a
replayed batch writes nothing.

Exports arrive in pieces: lines come late, are restated or build on last week's snapshot.
So each load first adds its new lines to those kept below ``<store>/_lines`` and derives the
facts from all of them; the stored facts equal those of one load of everything.

Order matters where the data says so: credit-memo offsets are appended to
the adjustments before the deliveries they answer are written, and loaded
weeks are recorded only after the sales they cover.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.operators import banners, facts, merge, offsets, repairs, stock
from shelfline.plans.workspace import Workspace
from shelfline.session import new_stage_root, stage
from shelfline.sources import settings as settings_src
from shelfline.sources import scan_feed, sheets, snapshots
from shelfline.sources.sheets import LAYOUT_COLUMNS
from shelfline.sources.tables import Tables

MONTHLY = ("division", "month")
# Stored table -> (key, partition columns).  Without a key, rows are told apart by all their columns.
TABLES = {
    "sales": (facts.SALES_KEY, MONTHLY),
    "banner_sales": (facts.SALES_KEY, MONTHLY),
    "deliveries": (facts.DELIVERY_KEY, MONTHLY),
    "adjustments": (("entry_id",), ("division",)),
    "loaded_weeks": (("division", "store_year", "store_week"), ()),
    "items": (("code",), ()),
    "item_sizes": (("code",), ()),
    "stores": (("division", "store"), ()),
    "store_programs": (("store_program_id",), ()),
    "program_history": (("store_program_id", "date_updated"), ()),
    "planograms": (("program_id",), ()),
    "approvals": (("division", "code"), ()),
    "warehouse_stock": (("code",), ()),
    "upc_repairs": (("division", "sent_upc"), ()),
    "division_settings": (None, ()),
    "fiscal_days": (None, ()),
    "rack_layouts": (None, ()),
    "rack_revisions": (None, ()),
}


ADJUSTMENT_COLUMNS = ("entry_id", "division", "kind", "store", "item_group", "qty", "date_created",
                      "effective_date", "reason")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def versions(spark: SparkSession, store: str, table: str) -> list[int]:
    """Numbers of the committed versions of ``table``, oldest first."""
    fs, path = _fs(spark, f"{store}/{table}")
    if not fs.exists(path):
        return []
    return sorted(int(s.getPath().getName()[2:]) for s in fs.listStatus(path)
                  if s.getPath().getName().startswith("v=") and fs.exists(s.getPath().suffix("/_SUCCESS")))


def latest_version(spark: SparkSession, store: str, table: str) -> int | None:
    """Number of the newest committed version of ``table`` (None if there is none)."""
    return max(versions(spark, store, table), default=None)


def read_table(spark: SparkSession, store: str, table: str) -> DataFrame | None:
    """The stored ``table`` (None if there is none); of monthly tables the newest version of each division and month."""
    numbers = versions(spark, store, table)
    if not numbers:
        return None
    base = f"{store}/{table}"
    if TABLES[table][1] != MONTHLY:
        return spark.read.parquet(f"{base}/v={numbers[-1]}")
    rows = spark.read.option("basePath", base).parquet(*[f"{base}/v={n}" for n in numbers])
    newest = rows.groupBy(*MONTHLY).agg(F.max("v").alias("v"))  # reads no column, only the number of rows
    return merge.join_by_key(rows, F.broadcast(newest), (*MONTHLY, "v"), "left_semi").filter("not emptied").drop("month", "v", "emptied")


class Load:
    """One load run: merges batches into stored tables and collects their counts."""

    def __init__(self, spark: SparkSession, store: str):
        self.spark = spark
        self.store = store.rstrip("/")
        self.run_id = uuid.uuid4().hex
        self.counts: list[DataFrame] = []

    def all_lines(self, table: str, batch: DataFrame, hold_gaps: bool = False) -> DataFrame:
        """Keep the lines of ``batch`` that aren't stored yet; returns all stored ones."""
        path = f"{self.store}/_lines/{table}"
        fs, folder = _fs(self.spark, path)
        if fs.exists(folder):
            stored = self.spark.read.parquet(f"{path}/*").select(*batch.columns)
            if table == "ytd_snapshots":
                batch = _later_snapshots(batch, stored, hold_gaps)
            else:
                key = ("source_file", "line_no") if table in ("ledger_lines", "banner_feed") else batch.columns
                batch = merge.join_by_key(batch, stored, key, "left_anti")
        batch.write.mode("errorifexists").parquet(f"{path}/{self.run_id}")
        return self.spark.read.parquet(f"{path}/*").select(*batch.columns)

    def merge(self, table: str, batch: DataFrame, complete: bool = False) -> DataFrame:
        """Upsert ``batch`` into ``table``; writes the next version and returns it.

        A ``complete`` batch holds every key there is: stored keys that it lacks, which
        restated lines have left, go.
        """
        key, parts = TABLES[table]
        key = key or batch.columns
        if parts == MONTHLY:
            return self._merge_months(table, batch, key, complete)
        current = read_table(self.spark, self.store, table)
        if current is not None:
            current = current.select(*batch.columns)
        merged = merge.keyed_merge(current, batch, key)
        if complete:
            merged = merged.filter(F.col("action") != "keep")
        v = latest_version(self.spark, self.store, table)
        path = f"{self.store}/{table}/v={0 if v is None else v + 1}"
        writer = merged.drop("action").write.mode("errorifexists")
        if parts:
            writer = writer.partitionBy(*parts)
        writer.parquet(path)
        group = ["division"] if "division" in batch.columns else []
        counts = merge.merge_counts(merged.filter(F.col("action") != "keep"), group)
        if not group:
            counts = counts.withColumn("division", F.lit(None).cast("string"))
        self.counts.append(counts.select(F.lit(table).alias("table"), "division", "insert",
                                         "update", "unchanged"))
        return self.spark.read.parquet(path).select(*batch.columns)

    def _merge_months(self, table: str, batch: DataFrame, key, complete: bool) -> DataFrame:
        """Upsert ``batch`` and write only the divisions' months in which a row came, changed or went.

        A first pass counts what happens in each month, a second one merges the months to write.  A month that loses
        all its rows gets one row that says so.
        """
        dated = lambda rows: rows.withColumn("month", F.trunc("date", "month"))
        columns = [*batch.columns, "month"]
        current = read_table(self.spark, self.store, table)
        if current is not None:
            current = dated(current.select(*batch.columns))
        batch, going = dated(batch), "going" if complete else "keep"
        merged = merge.keyed_merge(current, batch, key).withColumn("action", F.expr(f"if(action = 'keep', '{going}', action)"))
        months = stage(merged.groupBy(*MONTHLY).agg(*[F.count_if(F.col("action") == a).alias(a) for a in (*merge.ACTIONS, "going")]),
                       f"{new_stage_root(self.spark)}/months")
        self.counts.append(months.groupBy("division").agg(*[F.sum(a).alias(a) for a in merge.ACTIONS[:3]])
                           .select(F.lit(table).alias("table"), "division", *merge.ACTIONS[:3]))
        touched = months.filter("insert + update + going > 0")
        if not touched.isEmpty():
            # One row per division and month, so small enough to send everywhere: it prunes the files that are read.
            within = lambda rows: merge.join_by_key(rows, F.broadcast(touched.select(*MONTHLY)), MONTHLY, "left_semi")
            rows = merge.keyed_merge(None if current is None else within(current), within(batch), key).withColumn("emptied", F.lit(False))
            if complete:
                rows = rows.filter("action <> 'keep'")
            emptied = touched.filter("insert + update + unchanged + keep = 0").select(*MONTHLY, F.lit(True).alias("emptied"))
            number = latest_version(self.spark, self.store, table)
            # Rows of a month go to one task, or to several if they are many: else every task would write a file for every month.
            (rows.select(*columns, "emptied").unionByName(emptied, allowMissingColumns=True).hint("rebalance", *MONTHLY).write.mode("errorifexists")
             .partitionBy(*MONTHLY).parquet(f"{self.store}/{table}/v={0 if number is None else number + 1}"))
        stored = read_table(self.spark, self.store, table)
        return (batch if stored is None else stored).select(*columns[:-1])

    def report(self, name: str, rows: DataFrame) -> None:
        """Write a check or quarantine report of this run, in this run's own folder."""
        rows.write.mode("errorifexists").parquet(f"{self.store}/_reports/{self.run_id}/{name}")

    def summary(self) -> DataFrame:
        return reduce(DataFrame.unionByName, self.counts)


def _later_snapshots(batch: DataFrame, stored: DataFrame, hold_gaps: bool) -> DataFrame:
    """Further lines of stored snapshot files, and files that end after all loaded ones of their division and year.

    Earlier weeks are already loaded, as part of a later difference if not on their own.  Files held for a gap
    aren't loaded yet, so the files they wait for still come in.
    """
    known = stored.select("source_file").distinct()
    year = ["division", "end_year"]
    files = snapshots.snapshot_files(stored).filter("origin_ok")
    if hold_gaps:
        files = files.join(facts.held_snapshots(facts.accepted_snapshots(files)).select("source_file"), "source_file", "left_anti")
    last = (files.groupBy(*year)
            .agg(F.max("end_week").alias("_last")))
    loaded = snapshots.snapshot_files(batch).join(last, year).filter("end_week <= _last")
    refused = loaded.select("source_file").join(known, "source_file", "left_anti")
    return snapshots.new_lines(batch.join(refused, "source_file", "left_anti").select(*batch.columns), stored)


def _repaired(spark: SparkSession, store: str, feed: DataFrame) -> DataFrame:
    """Scan lines with the UPC repairs found so far."""
    known = read_table(spark, store, "upc_repairs")
    return feed if known is None else repairs.repaired_feed(scan_feed.latest_versions(feed), known)


def _with_shared_exports(spark: SparkSession, store: str, sales: DataFrame) -> DataFrame:
    """``sales`` and the stored facts of the exports that divisions share, which go before those of the same key."""
    shared = read_table(spark, store, "banner_sales")
    if shared is None:
        return sales
    shared = shared.select(*facts.SALES_COLUMNS)
    return merge.join_by_key(sales, shared.select(*facts.SALES_KEY), facts.SALES_KEY, "left_anti").unionByName(shared)


def load_week(spark: SparkSession, raw_root: str, store: str, as_of: str, hold_gaps: bool = False) -> DataFrame:
    """Load one folder of raw exports; returns insert/update/unchanged counts per table.

    A snapshot that comes after a missing week is compared with the last one there is, so its sales cover several
    weeks.  With ``hold_gaps`` it is held and reported instead, and loads once the missing file has come.
    """
    run = Load(spark, store)
    t = Tables(spark, raw_root)
    lines = {name: run.all_lines(name, t.table(name), hold_gaps)
             for name in ("scan_feed", "ytd_snapshots", "ledger_lines", "program_sheet")}
    if hold_gaps:
        held = stage(facts.held_snapshots(facts.accepted_snapshots(snapshots.snapshot_files(lines["ytd_snapshots"]))),
                     f"{new_stage_root(spark)}/held")
        run.report("snapshot_held", held)
        lines["ytd_snapshots"] = lines["ytd_snapshots"].join(held.select("source_file"), "source_file", "left_anti")
    lines["scan_feed"] = _repaired(spark, store, lines["scan_feed"])
    new = Workspace(spark, tables=t.with_overrides(scan_feed=_repaired(spark, store, t.scan_feed)), as_of=as_of)
    ws = Workspace(spark, as_of=as_of, tables=t.with_overrides(**lines))

    # What later reports need besides the facts, as it is now.
    for name in ("division_settings", "fiscal_days", "rack_layouts", "rack_revisions"):
        run.merge(name, t.table(name).distinct(), complete=True)

    # Settings: divisions without exactly one season mode are refused and reported.
    run.report("season_mode", settings_src.check_season_mode(t.division_settings))

    # Dimensions.
    run.merge("items", t.item_catalog.dropDuplicates(["code"]).drop("size"))
    run.merge("item_sizes", t.item_catalog.filter(F.col("size").isNotNull())
              .select("code", "size").dropDuplicates(["code"]))
    run.merge("stores", ws.roster)
    run.report("program_identity", sheets.program_identity_moves(ws.t.program_sheet))
    stored_history = run.merge("program_history", ws.program_history)
    run.merge("store_programs", sheets.current_assignments(stored_history).drop("date_updated"))
    run.merge("planograms", ws.layouts.select("program_id", *LAYOUT_COLUMNS))
    run.merge("approvals", ws.prices)
    known = ws.warehouse_lines.join(ws.catalog.select("code"), "code", "left_semi")
    run.report("unknown_warehouse_codes",
               ws.warehouse_lines.join(ws.catalog.select("code"), "code", "left_anti"))
    # A late, older report doesn't replace newer stock.
    newest = sheets.latest_warehouse_stock(known)
    stored_stock = read_table(spark, store, "warehouse_stock")
    if stored_stock is not None:
        newest = sheets.latest_warehouse_stock(newest.unionByName(stored_stock))
    run.merge("warehouse_stock", newest)

    # Deliveries: quarantine, then offsets before the deliveries they answer.
    run.report("delivery_quarantine",
               facts.delivery_quarantine(new.parsed_ledger, t.division_settings)
               .filter(F.col("reason").isNotNull()))
    batch = ws.deliveries
    stored = read_table(spark, store, "deliveries")
    memo_key = ["division", "store", "date", "upc", "code", "num"]
    memos = batch.filter(F.col("type") == "Credit Memo")
    if stored is not None:
        memos = merge.join_by_key(
            memos, stored.filter(F.col("type") == "Credit Memo").select(*memo_key), memo_key, "left_anti")
    memos = memos.join(t.item_catalog.select("code", "item_group"), "code", "left")
    adjustments = run.merge("adjustments", t.stock_corrections.select(*ADJUSTMENT_COLUMNS))
    # After a stop before the deliveries were written, the memos' own offsets are stored already.
    own = offsets.offsets_as_adjustments(memos.withColumn("offset", F.lit(0)), as_of).select("entry_id")
    found = offsets.credit_memo_offsets(memos, adjustments.join(own, "entry_id", "left_anti"))
    adjustments = run.merge("adjustments", offsets.offsets_as_adjustments(found, as_of))
    run.merge("deliveries", batch)

    # Sales: quarantine refused lines, merge, then record the weeks loaded.
    run.report("scan_quarantine", facts.scan_quarantine(new.scan_lines, ws.parsed_ledger, ws.catalog))
    run.report("snapshot_refused", new.snapshot_files.join(
        ws.accepted_snapshots.select("source_file"), "source_file", "left_anti"))
    run.merge("sales", _with_shared_exports(spark, store, ws.sales_fact), complete=True)
    run.merge("loaded_weeks", facts.loaded_weeks(ws.sales_fact, ws.accepted_snapshots))

    # Ghost stock that earlier write-offs and offsets leave, with ids stable on rerun.
    left = Workspace(spark, tables=ws.t, as_of=as_of, adjustments=adjustments, parent=ws, tag="_left")
    run.merge("adjustments", stock.write_offs_as_adjustments(left.ghost_write_offs))
    return run.summary()


def load_repaired(spark: SparkSession, raw_root: str, store: str) -> DataFrame:
    """Load scan lines refused for their UPC alone after all, where the catalog tells the right one.

    Returns every refused UPC with its repair, if any, and the lines, units and sales it stands for.  Repairs are stored,
    so later weekly loads keep the repaired sales.  Lines without a repair are reported as refused.
    """
    run = Load(spark, store)
    t = Tables(spark, raw_root)
    feed, ledger_lines = run.all_lines("scan_feed", t.scan_feed), run.all_lines("ledger_lines", t.ledger_lines)
    lines = facts.counted_scan_lines(feed, t.division_settings.select("division"))
    found = stage(repairs.upc_repairs(lines, t.item_catalog), f"{new_stage_root(spark)}/repairs")
    run.merge("upc_repairs", found.filter("upc11 is not null").select("division", "sent_upc", "upc11"), complete=True)
    ws = Workspace(spark, tables=t.with_overrides(scan_feed=_repaired(spark, store, feed), ledger_lines=ledger_lines))
    run.report("scan_quarantine", facts.scan_quarantine(ws.scan_lines, ws.parsed_ledger, ws.catalog))
    batch = stage(ws.scan_sales, f"{new_stage_root(spark)}/scan_sales")
    run.merge("sales", _with_shared_exports(spark, store, batch))
    run.merge("loaded_weeks", batch.select("division", "store_year", "store_week").distinct())
    return found


def load_history(spark: SparkSession, history: DataFrame, store: str) -> DataFrame:
    """Append historical sales files to the stored sales; returns an account of every file.

    A file is refused whole if a row names another division than the one it is meant for; the refused files are
    reported with the divisions they name.  Rows of the others are appended as they are, equal ones included.  One task
    writes all rows of a file, so a file is stored whole or not at all: loading again adds nothing, and a load that was
    stopped goes on with the files that are missing.
    """
    run = Load(spark, store)
    foreign = ~F.col("division").eqNullSafe(F.col("target_division"))
    files = stage(history.groupBy("source_file").agg(
        F.count("*").alias("file_rows"), F.count_if(foreign).alias("foreign_rows"),
        F.array_join(F.array_sort(F.collect_set(F.when(foreign, F.coalesce("division", F.lit("null"))))), ",").alias("foreign_divisions"),
        F.sum("qty").alias("_qty"), F.sum("sales").alias("_sales")).withColumn("accepted", F.col("foreign_rows") == 0),
        f"{new_stage_root(spark)}/history_files")
    run.report("history_refused", files.filter("not accepted").select("source_file", "file_rows", "foreign_rows", "foreign_divisions"))
    wanted = files.filter("accepted").select("source_file")
    loaded = read_history(spark, store)
    if loaded is not None:
        wanted = wanted.join(loaded.select("source_file").distinct(), "source_file", "left_anti")
    (history.join(wanted, "source_file", "left_semi").select("source_file", *facts.SALES_COLUMNS).repartition("source_file")
     .write.mode("append").partitionBy("division").parquet(f"{run.store}/sales_history"))
    added = lambda column, type_: F.when(F.col("accepted"), F.coalesce(column, F.lit(0))).otherwise(0).cast(type_)
    return files.select("source_file", "file_rows", "foreign_rows", "accepted", added("_qty", "bigint").alias("added_units"),
                        added("_sales", "decimal(18,2)").alias("added_sales"))


def read_history(spark: SparkSession, store: str) -> DataFrame | None:
    """The historical sales loaded so far, with their source_file (None if there are none)."""
    path = f"{store.rstrip('/')}/sales_history"
    fs, folder = _fs(spark, path)
    if not fs.exists(folder) or not any(s.isDirectory() and "=" in s.getPath().getName() for s in fs.listStatus(folder)):
        return None
    return spark.read.parquet(path)


def read_sales(spark: SparkSession, store: str) -> DataFrame | None:
    """The stored sales fact: the weekly loads' rows, one per key, and the historical ones."""
    parts = [table.select(*facts.SALES_COLUMNS) for table in (read_table(spark, store, "sales"), read_history(spark, store)) if table is not None]
    return reduce(DataFrame.unionByName, parts) if parts else None


def load_banners(spark: SparkSession, raw_root: str, store: str) -> DataFrame:
    """Load the daily exports that divisions share into the stored sales; returns their fact rows.

    The facts come from all lines loaded so far, so files may arrive in pieces, and loading them again changes
    nothing.  Refused lines are written to a report with their reason, and the weeks loaded are recorded.
    """
    run = Load(spark, store)
    ws = Workspace(spark, raw_root)
    settings = ws.division_settings
    lines = banners.counted_lines(run.all_lines("banner_feed", ws.t.banner_feed), ws.t.store_routes, settings)
    run.report("banner_quarantine", banners.banner_quarantine(lines, ws.parsed_ledger, ws.catalog))
    batch = stage(banners.banner_sales(lines, ws.parsed_ledger, ws.catalog, settings, ws.fiscal_days),
                  f"{new_stage_root(spark)}/banner_sales")
    run.merge("banner_sales", batch)
    run.merge("sales", batch)
    run.merge("loaded_weeks", batch.select("division", "store_year", "store_week").distinct())
    return batch
