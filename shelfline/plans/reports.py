"""The weekly reports: named tables written as one folder per report.

A report is a dictionary of lazy DataFrames over one workspace, so stock,
the sales fact and the restock decision are each computed once however many
parts read them.  Each part is written as Parquet (or CSV) below the report
folder, partitioned by division where it has one, so a reader opens one
division's files only.  The writer returns a per-part, per-division row
count read back from the written files.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.operators import approval, sales, space, stock
from shelfline.plans.workspace import Workspace


def internal_parts(run) -> dict[str, DataFrame]:
    """The vendor's own weekly report: what to ship and why, with the stock behind it.

    ``run`` is a ``RestockRun``.
    """
    w = run.ws
    return {
        "restock_orders": run.orders,
        "pick_matrix": run.picks,
        "on_hand": run.stock,
        "on_hand_after_restock": run.after,
        "restock_reasons": run.reasons,
        "bucket_space": run.space,
        "store_space": run.room,
        "high_returns": stock.high_returns(run.stock, w.division_settings),
        "store_rank": sales.store_rank(w.sales_fact, w.reporting_context),
        "approved_items": approval.approved_items(w.prices, w.warehouse_stock, w.catalog).select(
            "division", "code", "display_size", "item_group", "store_price", "on_hand",
            "case_size", "cases"),
        "store_program_summary": space.store_program_summary(w.assignments, run.racks, w.roster),
    }


def external_parts(ws: Workspace, no_scan: DataFrame, orders: DataFrame) -> dict[str, DataFrame]:
    """The report for retail partners: order lines, store sales, leaders, summaries, no-scan lists, stock."""
    ctx = ws.reporting_context
    comparison = ws._stage("store_comparison", sales.store_comparison(ws.sales_fact, ws.catalog, ctx, "sales"))
    return {
        "restock_orders": orders,
        "store_sales_comparison": comparison,
        "store_units_comparison": sales.store_comparison(ws.sales_fact, ws.catalog, ctx, "qty"),
        "top_stores": sales.top_stores(comparison),
        "ytd_summary_core": sales.ytd_summary(ws.sales_fact, ws.catalog, ctx, core_only=True),
        "ytd_summary_all": sales.ytd_summary(ws.sales_fact, ws.catalog, ctx, core_only=False),
        "item_rank_sales": sales.item_rank(ws.sales_fact, ws.catalog, ctx, "sales"),
        "item_rank_units": sales.item_rank(ws.sales_fact, ws.catalog, ctx, "qty"),
        "no_scan_in_season": no_scan,
        "no_scan_initial_display": stock.no_scan_initial_display(ws.on_hand),
        "on_hand": ws.on_hand.select(*stock.ON_HAND_COLUMNS),
    }


def chain_parts(ws: Workspace) -> dict[str, DataFrame]:
    """The chain report: overview and period sales of each chain and of its divisions."""
    ctx = ws.reporting_context
    return {
        "chain_overview": sales.chain_overview(ws.sales_fact, ctx, ws.division_settings),
        "period_sales_chain": sales.period_sales(ws.sales_fact, ctx, ws.fiscal_days,
                                                 ws.division_settings, "chain"),
        "period_sales_division": sales.period_sales(ws.sales_fact, ctx, ws.fiscal_days,
                                                    ws.division_settings, "division"),
        "division_store_sales": sales.division_store_sales(ws.sales_fact, ctx),
    }


def write_report(spark: SparkSession, parts: dict[str, DataFrame], out_dir: str,
                 fmt: str = "parquet") -> DataFrame:
    """Write every part below ``out_dir`` and return (part, division, rows) read back.

    Parts with a ``division`` column are partitioned by it; chain-level parts
    are written whole.  ``out_dir`` must be a new folder.
    """
    counts = []
    for name, df in parts.items():
        path = f"{out_dir}/{name}"
        writer = df.write.mode("errorifexists")
        by_division = "division" in df.columns
        if by_division:
            writer = writer.partitionBy("division")
        if fmt == "csv":
            writer.option("header", True).csv(path)
            back = spark.read.schema(df.schema).option("header", True).csv(path)
        else:
            writer.parquet(path)
            back = spark.read.schema(df.schema).parquet(path)
        division = F.col("division") if by_division else F.lit(None).cast("string")
        counts.append(back.groupBy(division.alias("division"))
                      .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
                      .select(F.lit(name).alias("part"), "division", "rows"))
    return reduce(DataFrame.unionByName, counts)
