"""The whole week: load the new exports, write off ghost stock, order cases, write all reports.

Everything after the load reads the stored tables alone, so reports can be written again at any time
without the raw exports.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.operators import stock
from shelfline.plans import jobs, reports
from shelfline.plans.queries import RestockRun
from shelfline.plans.workspace import Workspace
from shelfline.session import new_stage_root
from shelfline.sources.tables import Tables


def open_store(spark: SparkSession, store: str, as_of: str) -> Workspace:
    """A workspace over the tables that the weekly loads wrote below ``store``."""
    read = lambda name: jobs.read_table(spark, store, name)
    items = read("items").join(read("item_sizes"), "code", "left")
    tables = Tables(spark, store, {"item_catalog": items} | {
        name: read(name) for name in ("division_settings", "fiscal_days", "rack_layouts", "rack_revisions")})
    stored = {"sales_fact": "sales", "deliveries": "deliveries", "assignments": "store_programs", "program_history": "program_history",
              "roster": "stores", "prices": "approvals", "warehouse_stock": "warehouse_stock"}
    return Workspace(spark, tables=tables, as_of=as_of, adjustments=read("adjustments"),
                     derived={name: read(table) for name, table in stored.items()})


def write_reports(spark: SparkSession, store: str, as_of: str, out_dir: str) -> DataFrame:
    """Write the internal, partner and chain reports from the stored tables; rows per report, part and division."""
    run = RestockRun(open_store(spark, store, as_of))
    ws = run.base
    unsold = stock.no_scan_in_season(ws.on_hand, ws.enriched.filter("kind <> 'sale'"), as_of, ws.deliveries)
    parts = {"internal": reports.internal_parts(run), "partner": reports.external_parts(ws, unsold, run.orders),
             "chain": reports.chain_parts(ws)}
    return reduce(DataFrame.unionByName, [
        reports.write_report(spark, tables, f"{out_dir}/{name}").select(F.lit(name).alias("report"), "part", "division", "rows")
        for name, tables in parts.items()])


def run_week(spark: SparkSession, raw_root: str, store: str, as_of: str, out_dir: str | None = None) -> DataFrame:
    """Load a folder of raw exports into ``store``, then write all reports; rows per report, part and division.

    The load writes off ghost stock before the orders are made, so racks that only seem full get new cases.
    """
    jobs.load_week(spark, raw_root, store, as_of)
    return write_reports(spark, store, as_of, out_dir or f"{new_stage_root(spark)}/reports")
