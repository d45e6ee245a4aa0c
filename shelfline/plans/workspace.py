"""The derived tables of one run, built lazily from a folder of raw tables.

A ``Workspace`` is the week's job in DataFrame form: settings, the two fact
tables, stock and the space model, each built once per workspace and shared
by every report that needs it.

The tables that many outputs share - the parsed ledger, the sales fact, the
deliveries and stock on hand - are staged: written once as Parquet below the session's shared
folder and read back.  That keeps every plan above them short, lets a lost
executor resume from the staged files instead of the raw feeds, and gives
later reads column pruning and filter pushdown.  Everything else stays lazy.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.operators import facts, sales, stock
from shelfline.session import new_stage_root, stage
from shelfline.sources import ledger, settings as settings_src, sheets, snapshots
from shelfline.sources.tables import Tables

DEFAULT_AS_OF = "2024-12-29"
FACTS = ("sales_fact", "deliveries")


class Workspace:
    """Derived DataFrames over the raw tables below ``root``."""

    def __init__(self, spark: SparkSession, root: str | None = None, *,
                 tables: Tables | None = None, as_of: str = DEFAULT_AS_OF,
                 adjustments: DataFrame | None = None, before: str | None = None,
                 staging: bool = True, parent: "Workspace | None" = None, tag: str = "",
                 derived: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.t = tables if tables is not None else Tables(spark, root)
        self.as_of = as_of
        self._adjustments = adjustments
        self.before = before
        self.staging = staging
        self.parent = parent
        self.tag = tag
        self._root_box = parent._root_box if parent is not None else [None]
        # Derived tables that are there already, such as stored ones; a workspace made from this one cuts the facts itself.
        self.derived = dict(derived or (parent.derived if parent is not None else {}))
        self.__dict__.update({name: rows for name, rows in self.derived.items() if parent is None or name not in FACTS})

    def _stage(self, name: str, df: DataFrame) -> DataFrame:
        """Stage ``df`` under this run's folder (or return it as is when staging is off)."""
        if not self.staging:
            return df
        if self._root_box[0] is None:
            self._root_box[0] = new_stage_root(self.spark)
        return stage(df, f"{self._root_box[0]}/{name}{self.tag}")

    def facts_before(self, day: str) -> "Workspace":
        """The state as it was on ``day``: facts and adjustments dated before it, as_of = day."""
        return Workspace(self.spark, tables=self.t, as_of=day, adjustments=self._adjustments,
                         before=day, staging=self.staging, parent=self,
                         tag=f"{self.tag}_before_{day.replace('-', '')}")

    def _cut(self, df: DataFrame, column: str) -> DataFrame:
        if self.before is None:
            return df
        return df.filter(F.col(column) < F.to_date(F.lit(self.before)))

    # ------------------------------------------------------------ settings
    @cached_property
    def division_settings(self) -> DataFrame:
        return self.t.division_settings

    @cached_property
    def valid_settings(self) -> DataFrame:
        return settings_src.valid_settings(self.division_settings)

    @cached_property
    def catalog(self) -> DataFrame:
        return self.t.item_catalog

    @cached_property
    def fiscal_days(self) -> DataFrame:
        return self.t.fiscal_days

    # ------------------------------------------------------------ ledger
    @cached_property
    def parsed_ledger(self) -> DataFrame:
        """Staged, since deliveries and the item codes of both kinds of sales read it, and parsing costs more than reading."""
        if self.parent is not None:
            return self.parent.parsed_ledger
        return self._stage("parsed_ledger", ledger.parse_ledger(self.t.ledger_lines, self.division_settings))

    @cached_property
    def deliveries(self) -> DataFrame:
        if self.parent is not None:
            return self._cut(self.parent.deliveries, "date")
        return self._stage("deliveries",
                           facts.deliveries(self.parsed_ledger, self.division_settings))

    # ------------------------------------------------------------ scan feed
    @cached_property
    def scan_lines(self) -> DataFrame:
        return facts.counted_scan_lines(self.t.scan_feed, self.division_settings.select("division"))

    @cached_property
    def scan_codes(self) -> DataFrame:
        keys = self.scan_lines.filter(F.col("reason").isNull())
        return facts.resolve_item_codes(keys, self.parsed_ledger, self.catalog)

    @cached_property
    def scan_sales(self) -> DataFrame:
        return facts.scan_sales(self.scan_lines, self.parsed_ledger, self.catalog,
                                self.division_settings, self.fiscal_days)

    # ------------------------------------------------------------ snapshots
    @cached_property
    def snapshot_files(self) -> DataFrame:
        return snapshots.snapshot_files(self.t.ytd_snapshots)

    @cached_property
    def accepted_snapshots(self) -> DataFrame:
        return facts.accepted_snapshots(self.snapshot_files)

    @cached_property
    def snapshot_weekly(self) -> DataFrame:
        lines = snapshots.snapshot_lines(self.t.ytd_snapshots)
        return facts.snapshot_weekly_lines(lines, self.accepted_snapshots)

    @cached_property
    def snapshot_sales(self) -> DataFrame:
        return facts.snapshot_sales(self.snapshot_weekly, self.parsed_ledger, self.catalog,
                                    self.division_settings, self.fiscal_days)

    # ------------------------------------------------------------ facts
    @cached_property
    def sales_fact(self) -> DataFrame:
        """Scan sales and snapshot sales; the two feed kinds serve disjoint divisions."""
        if self.parent is not None:
            return self._cut(self.parent.sales_fact, "date")
        return self._stage("sales_fact", self.scan_sales.unionByName(self.snapshot_sales))

    @cached_property
    def reporting_context(self) -> DataFrame:
        """Staged, since nearly every sales report joins these few rows, and finding them takes all sales."""
        if self.parent is not None and self.before is None:
            return self.parent.reporting_context
        return self._stage("reporting_context", sales.reporting_context(self.sales_fact, self.division_settings))

    @cached_property
    def adjustments(self) -> DataFrame:
        adj = self._adjustments if self._adjustments is not None else self.t.stock_corrections
        return self._cut(adj, "effective_date")

    @cached_property
    def enriched(self) -> DataFrame:
        return stock.enrich_facts(stock.fact_rows(self.sales_fact, self.deliveries), self.catalog)

    @cached_property
    def windowed(self) -> DataFrame:
        return stock.season_window(self.enriched, self.deliveries, self.valid_settings)

    @cached_property
    def dated_stock(self) -> DataFrame:
        """Stock on hand with the last sale and delivery of each group: both take all facts, which are read once."""
        return self._stage("on_hand", stock.on_hand(self.windowed, self.adjustments, self.catalog, dated=True))

    @cached_property
    def on_hand(self) -> DataFrame:
        return self.dated_stock.select(*stock.ON_HAND_COLUMNS)

    # ------------------------------------------------------------ racks
    @cached_property
    def program_history(self) -> DataFrame:
        return sheets.program_history(self.t.program_sheet)

    @cached_property
    def assignments(self) -> DataFrame:
        return sheets.current_assignments(self.program_history)

    @cached_property
    def layouts(self) -> DataFrame:
        return sheets.rack_layouts(self.t.rack_layouts)

    @cached_property
    def roster(self) -> DataFrame:
        return sheets.roster(self.t.store_roster)

    # ------------------------------------------------------------ stock views
    @cached_property
    def inventory_age(self) -> DataFrame:
        return stock.inventory_age(self.dated_stock, self.assignments, self.layouts)

    @cached_property
    def ghost_candidates(self) -> DataFrame:
        return stock.ghost_candidates(self.inventory_age, self.division_settings, self.as_of)

    @cached_property
    def ghost_write_offs(self) -> DataFrame:
        return stock.ghost_write_offs(self.ghost_candidates, self.as_of)

    def after_write_offs(self) -> "Workspace":
        """The same workspace with this run's ghost write-offs appended to adjustments."""
        extra = stock.write_offs_as_adjustments(self.ghost_write_offs)
        adj = self.adjustments.select(*extra.columns).unionByName(extra)
        after = Workspace(self.spark, tables=self.t, as_of=self.as_of, adjustments=adj,
                          staging=self.staging, parent=self, tag=f"{self.tag}_after_write_offs")
        # Write-offs only move the adjustment of rows that exist, so stock
        # after them is this stock plus the write-offs - no second pass over
        # the facts.
        after.__dict__["dated_stock"] = after._stage(
            "on_hand", stock.apply_adjustments(self.dated_stock, extra))
        return after

    # ------------------------------------------------------------ prices
    @cached_property
    def prices(self) -> DataFrame:
        return sheets.unpivot_price_sheet(self.t.price_sheet)

    @cached_property
    def warehouse_lines(self) -> DataFrame:
        return sheets.parse_warehouse_report(self.t.warehouse_report)

    @cached_property
    def warehouse_stock(self) -> DataFrame:
        known = self.warehouse_lines.join(self.catalog.select("code"), "code", "left_semi")
        return sheets.latest_warehouse_stock(known)
