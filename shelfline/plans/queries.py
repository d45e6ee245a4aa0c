"""Named queries over a folder of raw tables.

Each function takes a session and the folder holding the raw tables
(``<root>/<table>.parquet``) and returns a lazy DataFrame with the query's
documented columns.  They are the building blocks of the weekly jobs in
``plans.jobs`` and can be run on their own for inspection.
"""

from __future__ import annotations

from datetime import date, timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.operators import (
    approval, checks, facts, forecast, history, increments, restock, routing, sales, sell_through as departures,
    space, stock,
)
from shelfline.plans import reports
from shelfline.plans.workspace import DEFAULT_AS_OF, Workspace
from shelfline.session import new_stage_root
from shelfline.sources.tables import Tables
from shelfline.sources import ledger, settings as settings_src, sheets, snapshots

SALES_COLUMNS = list(facts.SALES_COLUMNS)


def _ws(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> Workspace:
    return Workspace(spark, root, as_of=as_of)


# ------------------------------------------------------------------ settings

def load_settings(spark: SparkSession, root: str) -> DataFrame:
    """Typed settings of every division with exactly one season mode."""
    return settings_src.load_settings(_ws(spark, root).division_settings)


def check_season_mode(spark: SparkSession, root: str) -> DataFrame:
    """Divisions whose settings do not set exactly one season mode."""
    return settings_src.check_season_mode(_ws(spark, root).division_settings)


# ------------------------------------------------------------------ ledger

def resolve_division(spark: SparkSession, root: str) -> DataFrame:
    """Division of each ledger customer path."""
    ws = _ws(spark, root)
    return ledger.resolve_division(ws.t.ledger_lines, ws.division_settings)


def parse_delivery_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Ledger lines as delivery and credit rows with division, store, UPC and code."""
    return _ws(spark, root).parsed_ledger.select(*ledger.PARSED_COLUMNS)


def check_credit_sign(spark: SparkSession, root: str) -> DataFrame:
    """Credit memo lines with a positive quantity."""
    return facts.check_credit_sign(_ws(spark, root).parsed_ledger)


def check_delivery_season(spark: SparkSession, root: str) -> DataFrame:
    """Invoices with the opposite season's code in single-season divisions; bad setups."""
    ws = _ws(spark, root)
    return facts.check_delivery_season(ws.parsed_ledger, ws.division_settings)


def check_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Delivery keys on two or more lines of one ledger file."""
    return facts.check_duplicate_keys(_ws(spark, root).parsed_ledger)


def load_delivery_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Delivery fact rows: one per key, latest file winning, lines of one file summed."""
    return _ws(spark, root).deliveries.select(*facts.DELIVERY_COLUMNS)


# ------------------------------------------------------------------ scan feed

def check_division_labels(spark: SparkSession, root: str) -> DataFrame:
    """Scan lines whose division label names no known division."""
    return checks.check_division_labels(_ws(spark, root).scan_lines)


def check_upc_length(spark: SparkSession, root: str) -> DataFrame:
    """Scan lines whose UPC is not 11 characters."""
    return checks.check_upc_length(_ws(spark, root).scan_lines)


def resolve_item_code(spark: SparkSession, root: str) -> DataFrame:
    """Item code of each sold UPC at a store: delivery history first, else catalog."""
    return _ws(spark, root).scan_codes


def load_scan_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales fact rows from the daily and weekly scan feeds."""
    return _ws(spark, root).scan_sales.select(*SALES_COLUMNS)


def calendar_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Vendor and retailer fiscal year and week of every sold day."""
    ws = _ws(spark, root)
    days = ws.t.scan_feed.select("day").distinct()
    cal = F.broadcast(ws.fiscal_days.select(
        F.col("date").alias("day"), *[F.col(c).cast("int").alias(c) for c in
                                      ("vendor_year", "vendor_week", "retail_year", "retail_week",
                                       "retail_period")]))
    return days.join(cal, "day", "left")


def filter_since_last_load(spark: SparkSession, root: str,
                           cutoff: str = "2024-07-01 00:00:00") -> DataFrame:
    """New daily scan lines that still need loading, reloading the last stored day."""
    ws = _ws(spark, root)
    return increments.since_last_load(ws.t.scan_feed, ws.division_settings, cutoff)


def sales_corrections_log(spark: SparkSession, root: str) -> DataFrame:
    """Scan lines restated after first load, with the change they made."""
    return checks.sales_corrections_log(_ws(spark, root).t.scan_feed)


def feed_load_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per scan file: lines read, repeated, restated, refused and loaded."""
    ws = _ws(spark, root)
    return checks.feed_load_audit(ws.t.scan_feed, ws.scan_lines)


# ------------------------------------------------------------------ snapshots

def check_snapshot_origin(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot files that do not start at week 1 of their year."""
    return checks.check_snapshot_origin(_ws(spark, root).snapshot_files)


def check_snapshot_sequence(spark: SparkSession, root: str) -> DataFrame:
    """Week gaps and replays between consecutive snapshots of a division."""
    return checks.check_snapshot_sequence(_ws(spark, root).snapshot_files)


def filter_own_upc(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot lines of the vendor's own UPC range."""
    return snapshots.filter_own_upc(_ws(spark, root).t.ytd_snapshots)


def cumulative_to_weekly(spark: SparkSession, root: str,
                         cur_file: str = "highland_ytd_202410.csv",
                         prev_file: str = "highland_ytd_202409.csv") -> DataFrame:
    """One week's sales per (store, upc): difference of two snapshot files."""
    ytd = _ws(spark, root).t.ytd_snapshots
    lines = (ytd.filter(F.col("store").isNotNull() & (F.col("upc") != "TOTAL"))
             .groupBy("source_file", "store", "upc")
             .agg(F.sum("sales_ytd").alias("sales_ytd"), F.sum("units_ytd").alias("units_ytd")))
    cur = lines.filter(F.col("source_file") == cur_file).drop("source_file")
    prev = lines.filter(F.col("source_file") == prev_file).drop("source_file")
    return snapshots.cumulative_to_weekly(cur, prev)


def load_ytd_snapshot_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales fact rows from cumulative snapshot differences."""
    return _ws(spark, root).snapshot_sales.select(*SALES_COLUMNS)


def record_loaded_weeks(spark: SparkSession, root: str) -> DataFrame:
    """Retailer weeks each division has loaded."""
    ws = _ws(spark, root)
    return facts.loaded_weeks(ws.sales_fact, ws.accepted_snapshots)


# ------------------------------------------------------------------ unions

def all_sales_union(spark: SparkSession, root: str) -> DataFrame:
    """All divisions' sales facts with the restock code."""
    ws = _ws(spark, root)
    return ws.sales_fact.join(ws.catalog.select("code", "unique_replen_code"), "code", "left") \
        .select(*SALES_COLUMNS, "unique_replen_code")


def all_deliveries_union(spark: SparkSession, root: str) -> DataFrame:
    """All divisions' deliveries with the restock code."""
    ws = _ws(spark, root)
    return ws.deliveries.join(ws.catalog.select("code", "unique_replen_code"), "code", "left") \
        .select(*facts.DELIVERY_COLUMNS, "unique_replen_code")


def all_store_programs(spark: SparkSession, root: str) -> DataFrame:
    """Distinct store, program, activity and notes across all divisions."""
    ws = _ws(spark, root)
    notes = ws.roster.select("division", "store", "notes")
    return (ws.assignments.join(notes, ["division", "store"], "left")
            .select("division", "store", "program_id", "activity", "notes").distinct())


# ------------------------------------------------------------------ stock

def enrich_facts(spark: SparkSession, root: str) -> DataFrame:
    """Sales and delivery facts with catalog attributes."""
    return _ws(spark, root).enriched.select(*stock.ENRICH_COLUMNS)


def season_window_facts(spark: SparkSession, root: str) -> DataFrame:
    """Enriched facts marked with whether they count toward stock."""
    return _ws(spark, root).windowed.select("kind", "division", "store", "date", "code", "qty", "counts")


def on_hand(spark: SparkSession, root: str) -> DataFrame:
    """Stock on hand per store and item group."""
    return _ws(spark, root).on_hand.select(*stock.ON_HAND_COLUMNS)


def high_returns(spark: SparkSession, root: str) -> DataFrame:
    """On-hand rows whose returns reach the division's limit."""
    ws = _ws(spark, root)
    return stock.high_returns(ws.on_hand, ws.division_settings)


def inventory_age(spark: SparkSession, root: str) -> DataFrame:
    """On-hand rows with last sale, last delivery and rack space."""
    return _ws(spark, root).inventory_age


def ghost_candidates(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Stock on the books that long has neither sold nor been delivered."""
    return _ws(spark, root, as_of).ghost_candidates


def ghost_write_offs(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Adjustments writing off ghost stock, one per candidate."""
    return _ws(spark, root, as_of).ghost_write_offs


def no_scan_in_season(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Groups with stock and no sales, not delivered in the last 21 days."""
    return _no_scan(_ws(spark, root, as_of))


def no_scan_initial_display(spark: SparkSession, root: str) -> DataFrame:
    """Stores whose on-hand rows show no sales at all."""
    return stock.no_scan_initial_display(_ws(spark, root).on_hand)


def size_buildup(spark: SparkSession, root: str) -> DataFrame:
    """Share of large-size all-year stock per store and group."""
    ws = _ws(spark, root)
    return stock.size_buildup(ws.enriched, ws.on_hand, ws.catalog, ws.assignments, ws.layouts)


def stock_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Each store's book stock rolled forward month by month."""
    ws = _ws(spark, root)
    return history.stock_by_month(ws.enriched, ws.adjustments)


# ------------------------------------------------------------------ racks

def rack_productivity(spark: SparkSession, root: str) -> DataFrame:
    """Sales per case of rack space, with the racks each store had at the time."""
    ws = _ws(spark, root)
    layouts = sheets.refitted_layouts(ws.t.rack_layouts, ws.t.rack_revisions)
    return history.rack_productivity(ws.sales_fact, ws.catalog, ws.program_history, layouts)


def check_program_identity(spark: SparkSession, root: str) -> DataFrame:
    """Assignment ids that moved to another store or division."""
    return sheets.program_identity_moves(_ws(spark, root).t.program_sheet)


def load_program_sheet(spark: SparkSession, root: str) -> DataFrame:
    """Dated history of rack assignment changes."""
    return _ws(spark, root).program_history


def load_rack_layouts(spark: SparkSession, root: str) -> DataFrame:
    """Rack layouts: eight capacities and the stated total per program."""
    return _ws(spark, root).layouts


def load_store_roster(spark: SparkSession, root: str) -> DataFrame:
    """Stores with initial, notes and hold flag."""
    return _ws(spark, root).roster


def shipping_holds(spark: SparkSession, root: str) -> DataFrame:
    """Stores on shipping hold by their notes."""
    return sheets.shipping_holds(_ws(spark, root).t.store_roster)


def store_program_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per store: notes, summed active capacities and program ids."""
    ws = _ws(spark, root)
    return space.store_program_summary(ws.assignments, ws.layouts, ws.roster)


def bucket_space(spark: SparkSession, root: str) -> DataFrame:
    """Cases, allocated and free space per store, display size and slot."""
    ws = _ws(spark, root)
    return space.bucket_space(ws.on_hand, ws.assignments, ws.layouts)


def store_space(spark: SparkSession, root: str) -> DataFrame:
    """Free rack room per store."""
    ws = _ws(spark, root)
    return space.store_space(ws.on_hand, ws.assignments, ws.layouts)


def open_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Buckets with free space, their threshold and visiting rank."""
    ws = _ws(spark, root)
    b = space.bucket_space(ws.on_hand, ws.assignments, ws.layouts)
    return space.open_buckets(b, ws.division_settings).select(
        "division", "store", "display_size", "slot", "season", "free", "threshold", "is_open", "rank")


# ------------------------------------------------------------------ items

def load_item_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The item catalog, one row per code."""
    return _ws(spark, root).catalog.dropDuplicates(["code"])


def unpivot_price_sheet(spark: SparkSession, root: str) -> DataFrame:
    """One approval price per division and code."""
    return _ws(spark, root).prices


def load_price_sheet(spark: SparkSession, root: str) -> DataFrame:
    """Approval prices keyed by division and code."""
    return _ws(spark, root).prices


def parse_warehouse_report(spark: SparkSession, root: str) -> DataFrame:
    """On-hand units per report date and code."""
    return _ws(spark, root).warehouse_lines.select("report_date", "code", "on_hand")


def load_warehouse_report(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse on-hand per code from the latest report that lists it."""
    return _ws(spark, root).warehouse_stock


def approved_items(spark: SparkSession, root: str) -> DataFrame:
    """Approved codes per division with warehouse units and cases."""
    ws = _ws(spark, root)
    return approval.approved_items(ws.prices, ws.warehouse_stock, ws.catalog).select(
        "division", "code", "display_size", "item_group", "store_price", "on_hand", "case_size", "cases")


def item_eligibility(spark: SparkSession, root: str) -> DataFrame:
    """Per division and item group: approved, warehouse cases, in stock."""
    ws = _ws(spark, root)
    return approval.item_eligibility(ws.prices, ws.warehouse_stock, ws.catalog, ws.division_settings)


def initial_order(spark: SparkSession, root: str) -> DataFrame:
    """Item group to place in an empty bucket, per display size and season."""
    ws = _ws(spark, root)
    pool = approval.stocked_pool(approval.approved_items(ws.prices, ws.warehouse_stock, ws.catalog),
                                 ws.division_settings)
    return approval.initial_order(pool)


# ------------------------------------------------------------------ restock

class RestockRun:
    """The restock decision for one workspace, after ghost write-offs."""

    def __init__(self, ws: Workspace):
        self.base = ws
        self.ws = ws.after_write_offs()
        w = self.ws
        self.stock = w.on_hand
        self.low = stock.low_return_rows(self.stock, w.division_settings)
        self.racks = sheets.refitted_layouts(w.t.rack_layouts, w.t.rack_revisions)
        self.space = space.bucket_space(self.stock, w.assignments, self.racks)
        self.buckets = space.open_buckets(self.space, w.division_settings)
        self.room = space.store_space(self.stock, w.assignments, self.racks)
        approved = approval.approved_items(w.prices, w.warehouse_stock, w.catalog)
        self.pool = approval.stocked_pool(approved, w.division_settings)
        self.initial = approval.initial_order(self.pool)
        self.eligibility = approval.item_eligibility(w.prices, w.warehouse_stock, w.catalog,
                                                     w.division_settings)
        self.items = restock.bucket_items(self.low, self.buckets)
        holds = w.roster.filter(F.col("on_hold")).select("division", "store")
        self.candidates = restock.candidate_rows(self.buckets, self.items, self.eligibility, self.pool,
                                                 self.initial, w.catalog, holds, w.division_settings)

    @cached_property
    def visited(self) -> DataFrame:
        """The decision table, staged on first use: orders, reasons, picks and the stock after restocking read it."""
        return self.ws._stage("restock_decisions",
                              restock.allocate(self.candidates, self.room, self.ws.division_settings))

    @cached_property
    def orders(self) -> DataFrame:
        return restock.restock_orders(self.visited, self.ws.roster)

    @cached_property
    def reasons(self) -> DataFrame:
        return restock.restock_reasons(self.visited)

    @cached_property
    def after(self) -> DataFrame:
        return restock.on_hand_after_restock(self.low, self.orders)

    @cached_property
    def picks(self) -> DataFrame:
        return restock.pick_matrix(self.orders)


def substitute_item(spark: SparkSession, root: str) -> DataFrame:
    """Replacement groups chosen for items that cannot ship."""
    run = RestockRun(_ws(spark, root))
    needing = (run.items.join(run.eligibility.select("division", "item_group", "approved", "in_stock"),
                              ["division", "item_group"], "left")
               .filter(~F.coalesce("approved", F.lit(False)) | ~F.coalesce("in_stock", F.lit(False)))
               .join(restock.group_profile(run.ws.catalog), "item_group", "left")
               .select(*restock.BUCKET, "season", "item_group", "type", "style"))
    return restock.substitutes(needing, run.pool, run.items)


def restock_orders(spark: SparkSession, root: str) -> DataFrame:
    """One-case order lines per store within bucket, store and warehouse limits."""
    return RestockRun(_ws(spark, root)).orders


def restock_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Why each visited bucket and item did or did not ship."""
    return RestockRun(_ws(spark, root)).reasons


def on_hand_after_restock(spark: SparkSession, root: str) -> DataFrame:
    """Low-return stock plus one case per own-item order line."""
    return RestockRun(_ws(spark, root)).after


def pick_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Cases by store and item with totals, for warehouse picking."""
    return RestockRun(_ws(spark, root)).picks


# ------------------------------------------------------------------ sales

def reporting_context(spark: SparkSession, root: str) -> DataFrame:
    """Per division the reporting year, week and weeks sold."""
    ws = _ws(spark, root)
    return sales.reporting_context(ws.sales_fact, ws.division_settings)


def _ctx(ws: Workspace) -> DataFrame:
    return ws.reporting_context


def store_sales_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Core sales per store: this week, last week, last year, year to date, changes."""
    ws = _ws(spark, root)
    return sales.store_comparison(ws.sales_fact, ws.catalog, _ctx(ws), "sales")


def store_units_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Core units per store: this week, last week, last year, year to date, changes."""
    ws = _ws(spark, root)
    return sales.store_comparison(ws.sales_fact, ws.catalog, _ctx(ws), "qty")


def top_stores(spark: SparkSession, root: str) -> DataFrame:
    """The twenty stores of each division with the highest year-to-date sales."""
    ws = _ws(spark, root)
    return sales.top_stores(sales.store_comparison(ws.sales_fact, ws.catalog, _ctx(ws), "sales"))


def ytd_summary_core(spark: SparkSession, root: str) -> DataFrame:
    """Core year to date per division with selling stores and weekly averages."""
    ws = _ws(spark, root)
    return sales.ytd_summary(ws.sales_fact, ws.catalog, _ctx(ws), core_only=True)


def ytd_summary_all(spark: SparkSession, root: str) -> DataFrame:
    """ytd_summary_core over all categories and seasons."""
    ws = _ws(spark, root)
    return sales.ytd_summary(ws.sales_fact, ws.catalog, _ctx(ws), core_only=False)


def division_store_sales(spark: SparkSession, root: str) -> DataFrame:
    """Per store in the reporting year: sales, units and the last two weeks."""
    ws = _ws(spark, root)
    return sales.division_store_sales(ws.sales_fact, _ctx(ws))


def period_sales_chain(spark: SparkSession, root: str) -> DataFrame:
    """Rounded sales and units per chain and retail period, with totals."""
    ws = _ws(spark, root)
    return sales.period_sales(ws.sales_fact, _ctx(ws), ws.fiscal_days, ws.division_settings, "chain")


def period_sales_division(spark: SparkSession, root: str) -> DataFrame:
    """Rounded sales and units per division and retail period, with totals."""
    ws = _ws(spark, root)
    return sales.period_sales(ws.sales_fact, _ctx(ws), ws.fiscal_days, ws.division_settings, "division")


def chain_overview(spark: SparkSession, root: str) -> DataFrame:
    """Per division of a chain: year, week and last week sales, stores, chain total."""
    ws = _ws(spark, root)
    return sales.chain_overview(ws.sales_fact, _ctx(ws), ws.division_settings)


def item_rank_sales(spark: SparkSession, root: str) -> DataFrame:
    """Top ten item groups by sales per selling store."""
    ws = _ws(spark, root)
    return sales.item_rank(ws.sales_fact, ws.catalog, _ctx(ws), "sales")


def item_rank_units(spark: SparkSession, root: str) -> DataFrame:
    """Top ten item groups by units per selling store."""
    ws = _ws(spark, root)
    return sales.item_rank(ws.sales_fact, ws.catalog, _ctx(ws), "qty")


def store_rank(spark: SparkSession, root: str) -> DataFrame:
    """All stores of a division ranked by sales of the reporting year."""
    ws = _ws(spark, root)
    return sales.store_rank(ws.sales_fact, _ctx(ws))


def price_gap(spark: SparkSession, root: str) -> DataFrame:
    """Store item groups selling at least 1 below retail on average."""
    ws = _ws(spark, root)
    return sales.price_gap(ws.sales_fact, ws.catalog, ws.prices)


def store_range_sales(spark: SparkSession, root: str, year: int = 2024, low: int = 400,
                      high: int = 499) -> DataFrame:
    """A year's sales of stores outside a range of store numbers."""
    return sales.store_range_sales(_ws(spark, root).sales_fact, year, low, high)


def weekly_digest(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per division: year to date in thousands, sales per store, stores, no-scan trend."""
    ws = _ws(spark, root, as_of)
    summary = sales.ytd_summary(ws.sales_fact, ws.catalog, _ctx(ws), core_only=True)
    now = _no_scan(ws)
    prev_as_of = (date.fromisoformat(as_of) - timedelta(days=7)).isoformat()
    prev = _no_scan(ws.facts_before(prev_as_of))
    return sales.weekly_digest(summary, now, prev)


def _no_scan(ws: Workspace) -> DataFrame:
    dels = ws.enriched.filter(F.col("kind") != "sale")
    return stock.no_scan_in_season(ws.on_hand, dels, ws.as_of, ws.deliveries)


def check_references(spark: SparkSession, root: str) -> DataFrame:
    """Unknown codes, stores and programs, and item groups with mixed attributes."""
    ws = _ws(spark, root)
    ok_lines = ws.scan_lines.filter(F.col("reason").isNull())
    return checks.check_references(ws.parsed_ledger, ok_lines, ws.roster, ws.t.program_sheet,
                                   ws.layouts, ws.catalog)


# ------------------------------------------------------------------ routing

# A feed covering two divisions: stores of one range report for another
# division, and a store that still reports under its old number.
DEFAULT_RENUMBER = (("lakeshore", 101, 151),)
DEFAULT_RANGES = (("lakeshore", 100, 129, "lakeshore"), ("lakeshore", 130, 199, "eastport"))


def route_stores(spark: SparkSession, root: str, renumber=DEFAULT_RENUMBER,
                 ranges=DEFAULT_RANGES) -> DataFrame:
    """Scan and ledger lines with the division and store they are routed to.

    Scan lines are renumbered, then routed by store range; ledger lines keep
    their store numbers and are routed by range only.
    """
    ws = _ws(spark, root)
    rn = spark.createDataFrame(list(renumber), "division string, store bigint, new_store bigint")
    rg = spark.createDataFrame(list(ranges), "division string, low bigint, high bigint, target string")
    scan = (ws.scan_lines.filter(F.col("reason").isNull())
            .select(F.lit("scan").alias("source"), "source_file", "line_no", "division",
                    F.col("store").cast("bigint").alias("store")))
    led = ws.parsed_ledger.select(F.lit("ledger").alias("source"), "source_file", "line_no",
                                  "division", "store")
    cols = ["source", "source_file", "line_no", "division", "store", "routed_division", "routed_store"]
    return (routing.route_stores(scan, rn, rg, renumber_lines=True).select(*cols)
            .unionByName(routing.route_stores(led, rn, rg, renumber_lines=False).select(*cols)))


# ------------------------------------------------------------------ backfill


def load_sales_history(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Append the historical sales files to the stored sales, each once; an account of every file."""
    from shelfline.plans import jobs
    return jobs.load_history(spark, _ws(spark, root).t.sales_history, store or f"{new_stage_root(spark)}/warehouse")


def sell_through(spark: SparkSession, root: str) -> DataFrame:
    """How long each delivery stayed in its store, first in, first out."""
    return departures.sell_through(_ws(spark, root).enriched)


def forecast_units(spark: SparkSession, root: str, cutoff: str = "2024-12-01") -> DataFrame:
    """Units per division, item group and week for the four weeks from ``cutoff`` on."""
    return forecast.forecast_units(_ws(spark, root).enriched, cutoff)


# ------------------------------------------------------------------ report runs

def internal_report_run(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the internal weekly report; returns rows written per part and division."""
    run = RestockRun(_ws(spark, root))
    out = out_dir or f"{new_stage_root(spark)}/internal_report"
    return reports.write_report(spark, reports.internal_parts(run), out)


def external_report_run(spark: SparkSession, root: str, out_dir: str | None = None,
                        as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Write the weekly partner report; returns rows written per part and division."""
    ws = _ws(spark, root, as_of)
    out = out_dir or f"{new_stage_root(spark)}/external_report"
    return reports.write_report(spark, reports.external_parts(ws, _no_scan(ws), RestockRun(ws).orders), out)


def chain_report_run(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the chain report; returns rows written per part and division."""
    ws = _ws(spark, root)
    out = out_dir or f"{new_stage_root(spark)}/chain_report"
    return reports.write_report(spark, reports.chain_parts(ws), out)


# ------------------------------------------------------------------ streaming

def _stream_state(spark: SparkSession, name: str, state: str | None) -> str:
    return state or f"{new_stage_root(spark)}/{name}"


# ------------------------------------------------------------------ weekly load

def weekly_load_run(spark: SparkSession, root: str, store: str | None = None,
                    as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Load the raw tables into versioned stored tables; inserted, updated, unchanged per table."""
    from shelfline.plans import jobs
    return jobs.load_week(spark, root, store or f"{new_stage_root(spark)}/warehouse", as_of)


def repair_upcs(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Load scan lines with a broken UPC after all where the catalog tells the right one; every broken UPC."""
    from shelfline.plans import jobs
    return jobs.load_repaired(spark, root, store or f"{new_stage_root(spark)}/warehouse")


def weekly_cycle(spark: SparkSession, root: str, store: str | None = None, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Load the week, write off ghost stock, order cases and write all reports from the stored tables; rows per report part."""
    from shelfline.plans import cycle
    return cycle.run_week(spark, root, store or f"{new_stage_root(spark)}/warehouse", as_of)


def load_banner_sales(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Load the exports that two divisions share into the stored sales; their fact rows."""
    from shelfline.plans import jobs
    return jobs.load_banners(spark, root, store or f"{new_stage_root(spark)}/warehouse").select(*SALES_COLUMNS)
