"""Which items a division may receive, and whether the warehouse can supply them.

Prices come from the price sheet (999.00 = listed, not approved), stock from
the latest warehouse report.  These tables are bounded by divisions x items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NOT_APPROVED_PRICE = 999


def approved_items(prices: DataFrame, warehouse: DataFrame, catalog: DataFrame) -> DataFrame:
    """Approved (division, code) with warehouse units and whole cases (half to even)."""
    attrs = catalog.select("code", "display_size", "item_group", "season", "type", "style",
                           F.col("case_size").cast("int").alias("case_size"))
    rows = (prices.filter(F.col("store_price") < NOT_APPROVED_PRICE)
            .join(warehouse.select("code", "on_hand"), "code", "inner")
            .join(attrs, "code", "inner"))
    cases = F.bround(F.col("on_hand").cast("decimal(20,0)") / F.col("case_size").cast("decimal(10,0)"), 0)
    return rows.withColumn("cases", cases.cast("bigint")).select(
        "division", "code", "display_size", "item_group", F.col("store_price").cast("decimal(18,2)"),
        F.col("on_hand").cast("bigint"), "case_size", "cases", "season", "type", "style")


def item_eligibility(prices: DataFrame, warehouse: DataFrame, catalog: DataFrame,
                     settings: DataFrame) -> DataFrame:
    """Per (division, item_group): approved, warehouse cases and in-stock flag."""
    rows = (prices.join(catalog.select("code", "item_group",
                                       F.col("case_size").cast("int").alias("case_size")), "code", "inner")
            .join(warehouse.select("code", "on_hand"), "code", "left"))
    approved = F.col("store_price") < NOT_APPROVED_PRICE
    groups = (rows.groupBy("division", "item_group")
              .agg(F.max(approved).alias("approved"),
                   F.sum(F.when(approved, F.coalesce("on_hand", F.lit(0)))).alias("_units"),
                   F.max(F.when(approved, F.col("case_size"))).alias("_case")))
    minimum = F.broadcast(settings.select("division", F.col("cases_on_hand").alias("_min")))
    cases = F.when(F.col("approved"), F.try_divide(F.col("_units").cast("decimal(20,0)"),
                                                  F.col("_case").cast("decimal(10,0)")))
    return (groups.join(minimum, "division", "left")
            .withColumn("cases", cases.cast("decimal(18,6)"))
            .withColumn("in_stock", F.col("cases") >= F.col("_min"))
            .select("division", "item_group", "approved", "cases", "in_stock"))


def stocked_pool(approved: DataFrame, settings: DataFrame) -> DataFrame:
    """Approved codes with more warehouse cases than the division's minimum."""
    minimum = F.broadcast(settings.select("division", F.col("cases_on_hand").alias("_min")))
    return (approved.join(minimum, "division", "inner")
            .filter(F.col("cases") > F.col("_min")).drop("_min"))


def initial_order(pool: DataFrame) -> DataFrame:
    """Per (division, display_size, season): group of the best-stocked code of a pool of 2+."""
    w = Window.partitionBy("division", "display_size", "season")
    best = Window.partitionBy("division", "display_size", "season").orderBy(
        F.col("cases").desc(), F.col("code"))
    return (pool.withColumn("pool", F.count(F.lit(1)).over(w))
            .withColumn("_r", F.row_number().over(best))
            .filter((F.col("_r") == 1) & (F.col("pool") >= 2))
            .select("division", "display_size", "season", "item_group",
                    F.col("pool").cast("bigint").alias("pool")))
