"""Sales reports by store, item, fiscal period, division and chain.

Every report reads the sales fact once: each comparison is one conditional
aggregate rather than several scans joined back.  The reporting context
(one row per division) is broadcast; nothing is pulled to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline.functions import CORE_EXCLUDED, change_ratio, half_even, half_up

CORE_SEASONS = ("AY", "SS", "FW")


def reporting_context(sales_fact: DataFrame, settings: DataFrame) -> DataFrame:
    """Per division: reporting year Y, week W (after the lag) and weeks sold N.

    Y = max vendor_year; W = store_week of the latest date whose store_year
    is Y, minus the division's week lag; N = distinct store weeks in Y.
    The sales are summed up by week first, so all else works on a few rows.
    """
    weeks = (sales_fact.groupBy("division", "store_year", "store_week")
             .agg(F.max("vendor_year").alias("vendor_year"), F.max("date").alias("date")))
    y = weeks.groupBy("division").agg(F.max("vendor_year").alias("y"))
    in_y = weeks.join(F.broadcast(y), "division").filter(F.col("store_year") == F.col("y"))
    wk = (in_y.groupBy("division", "y")
          .agg(F.max(F.struct("date", "store_week")).getField("store_week").alias("_w"),
               F.countDistinct("store_week").alias("n")))
    lag = F.broadcast(settings.select("division", F.coalesce("week_lag", F.lit(0)).alias("_lag")))
    out = (y.join(wk.drop("y"), "division", "left").join(lag, "division", "left")
           .select("division", F.col("y").cast("int").alias("y"),
                   (F.col("_w") - F.coalesce("_lag", F.lit(0))).cast("int").alias("w"),
                   F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))
    return out


def _with_context(sales_fact: DataFrame, context: DataFrame) -> DataFrame:
    return sales_fact.join(F.broadcast(context), "division", "inner")


def _core_rows(sales_fact: DataFrame, catalog: DataFrame) -> DataFrame:
    """Sales rows flagged ``core``: category not excluded and a known season."""
    cat = catalog.select("code", "category", F.col("season").alias("_season"))
    core = (~F.col("category").isin(*CORE_EXCLUDED)) & F.col("_season").isin(*CORE_SEASONS)
    return (sales_fact.join(cat, "code", "left")
            .withColumn("core", F.coalesce(core, F.lit(False))))


def store_comparison(sales_fact: DataFrame, catalog: DataFrame, context: DataFrame,
                     measure: str = "sales") -> DataFrame:
    """Per store with any sale: this week, last week, same week last year, year to date."""
    rows = _with_context(_core_rows(sales_fact, catalog), context)
    m = F.col(measure)
    yr, wk, core = F.col("store_year"), F.col("store_week"), F.col("core")
    y, w = F.col("y"), F.col("w")

    def csum(cond):
        return F.sum(F.when(core & cond, m))

    agg = (rows.groupBy("division", "store")
           .agg(csum((yr == y) & (wk == w)).alias("wk"),
                csum((yr == y) & (wk == w - 1)).alias("prev_wk"),
                csum((yr == y - 1) & (wk == w)).alias("ly_wk"),
                csum((yr == y) & (wk <= w)).alias("ytd"),
                csum((yr == y - 1) & (wk <= w)).alias("ly_ytd")))
    typ = "decimal(18,2)" if measure == "sales" else "bigint"
    cols = ["wk", "prev_wk", "ly_wk", "ytd", "ly_ytd"]
    agg = agg.select("division", "store", *[F.col(c).cast(typ).alias(c) for c in cols])
    return agg.select(
        "division", "store", *cols,
        change_ratio(F.col("wk"), F.col("ly_wk")).alias("wk_change"),
        change_ratio(F.col("wk"), F.col("prev_wk")).alias("prev_change"),
        change_ratio(F.col("ytd"), F.col("ly_ytd")).alias("ytd_change"))


def top_stores(comparison: DataFrame, k: int = 20) -> DataFrame:
    """Per division the k stores with the highest year-to-date sales."""
    w = Window.partitionBy("division").orderBy(F.col("ytd").desc(), F.col("store"))
    return (comparison.filter(F.col("ytd").isNotNull())
            .withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k)
            .select("division", F.col("rank").cast("int"), "store", "ytd", "ly_ytd", "ytd_change"))


def ytd_summary(sales_fact: DataFrame, catalog: DataFrame, context: DataFrame,
                core_only: bool = True) -> DataFrame:
    """Per division: year to date this and last year, change, selling stores, weekly averages."""
    rows = _with_context(_core_rows(sales_fact, catalog), context)
    keep = F.col("core") if core_only else F.lit(True)
    yr, wk, y, w = F.col("store_year"), F.col("store_week"), F.col("y"), F.col("w")
    agg = (rows.groupBy("division", "n")
           .agg(F.sum(F.when(keep & (yr == y) & (wk <= w), F.col("sales"))).alias("_ytd"),
                F.sum(F.when(keep & (yr == y - 1) & (wk <= w), F.col("sales"))).alias("_ly"),
                F.countDistinct(F.when(keep & (yr == y), F.col("store"))).alias("stores")))
    ytd = half_up(F.col("_ytd"), 0)
    ly = half_up(F.col("_ly"), 0)
    out = agg.select("division", "n", ytd.alias("ytd"), ly.alias("ly_ytd"),
                     F.col("stores").cast("bigint").alias("stores"))
    change = F.when(F.col("ly_ytd") != 0, F.try_divide(
        (F.col("ytd") - F.col("ly_ytd")).cast("decimal(20,0)"), F.col("ly_ytd").cast("decimal(20,0)")))
    den = F.col("stores").cast("decimal(20,0)") * F.col("n").cast("decimal(20,0)")
    per_week = F.when(den != 0, F.round(F.try_divide(F.col("ytd").cast("decimal(20,0)"), den), 0))
    per_period = F.when(den != 0, F.round(F.try_divide(4 * F.col("ytd").cast("decimal(20,0)"), den), 0))
    return out.select("division", "ytd", "ly_ytd", change.cast("decimal(18,6)").alias("change"),
                      "stores", per_week.cast("decimal(18,0)").alias("per_store_week"),
                      per_period.cast("decimal(18,0)").alias("per_store_period"))


def division_store_sales(sales_fact: DataFrame, context: DataFrame) -> DataFrame:
    """Per store with a sale in Y: sales, units and sales of the last two weeks; missing is 0."""
    rows = _with_context(sales_fact, context).filter(F.col("store_year") == F.col("y"))
    wk = F.col("store_week")
    agg = (rows.groupBy("division", "store")
           .agg(F.sum("sales").alias("_s"), F.sum("qty").alias("_u"),
                F.sum(F.when(wk == F.col("w"), F.col("sales"))).alias("_w"),
                F.sum(F.when(wk == F.col("w") - 1, F.col("sales"))).alias("_p")))
    return agg.select(
        "division", "store",
        half_up(F.coalesce("_s", F.lit(0)), 0).alias("sales"),
        F.coalesce("_u", F.lit(0)).cast("bigint").alias("units"),
        half_up(F.coalesce("_w", F.lit(0)), 0).alias("wk"),
        half_up(F.coalesce("_p", F.lit(0)), 0).alias("prev_wk"))


def _period_rows(sales_fact: DataFrame, context: DataFrame, fiscal_days: DataFrame) -> DataFrame:
    periods = F.broadcast(fiscal_days.select("date", F.col("retail_period").cast("int").alias("period")))
    return (_with_context(sales_fact, context).filter(F.col("store_year") == F.col("y"))
            .join(periods, "date", "inner").filter(F.col("period").isNotNull()))


def _with_total(per_period: DataFrame, key: str) -> DataFrame:
    """Append, per key, a row with period NULL that adds up the rounded period rows."""
    total = (per_period.groupBy(key)
             .agg(F.sum("sales").cast("decimal(18,0)").alias("sales"),
                  F.sum("units").cast("bigint").alias("units"))
             .withColumn("period", F.lit(None).cast("int")))
    return per_period.unionByName(total.select(key, "period", "sales", "units"))


def period_sales(sales_fact: DataFrame, context: DataFrame, fiscal_days: DataFrame,
                 settings: DataFrame, by: str = "chain") -> DataFrame:
    """Rounded sales and units per retail period, by chain or division, plus totals."""
    rows = _period_rows(sales_fact, context, fiscal_days)
    if by == "chain":
        rows = rows.join(F.broadcast(settings.select("division", "chain")), "division", "inner")
    per = (rows.groupBy(by, "period")
           .agg(half_up(F.sum("sales"), 0).alias("sales"), F.sum("qty").cast("bigint").alias("units")))
    return _with_total(per, by)


def chain_overview(sales_fact: DataFrame, context: DataFrame, settings: DataFrame) -> DataFrame:
    """Per division of a chain: rounded sales this year, week and last week, active stores.

    Y and W are those of the chain's first division (by name) that has sales.
    A division with no sales in either week drops out.  A chain row (division
    NULL) adds the rounded rows and their stores.
    """
    chains = F.broadcast(settings.select("division", "chain"))
    first = Window.partitionBy("chain").orderBy("division")
    chain_ctx = F.broadcast(
        context.join(chains, "division", "inner")
        .withColumn("_r", F.row_number().over(first)).filter(F.col("_r") == 1)
        .select("chain", F.col("y").alias("cy"), F.col("w").alias("cw")))
    rows = (sales_fact.join(chains, "division", "inner").join(chain_ctx, "chain", "inner")
            .filter(F.col("store_year") == F.col("cy")))
    wk = F.col("store_week")
    agg = (rows.groupBy("chain", "division")
           .agg(F.sum("sales").alias("_y"),
                F.sum(F.when(wk == F.col("cw"), F.col("sales"))).alias("_w"),
                F.sum(F.when(wk == F.col("cw") - 1, F.col("sales"))).alias("_p"),
                F.count(F.when(wk == F.col("cw"), F.lit(1))).alias("_nw"),
                F.count(F.when(wk == F.col("cw") - 1, F.lit(1))).alias("_np"),
                F.countDistinct("store").alias("stores"))
           .filter((F.col("_nw") > 0) | (F.col("_np") > 0)))
    per = agg.select("chain", "division",
                     half_up(F.coalesce("_y", F.lit(0)), 0).alias("ytd"),
                     half_up(F.coalesce("_w", F.lit(0)), 0).alias("wk"),
                     half_up(F.coalesce("_p", F.lit(0)), 0).alias("prev_wk"),
                     F.col("stores").cast("bigint").alias("stores"))
    total = (per.groupBy("chain")
             .agg(*[F.sum(c).cast("decimal(18,0)").alias(c) for c in ("ytd", "wk", "prev_wk")],
                  F.sum("stores").cast("bigint").alias("stores"))
             .withColumn("division", F.lit(None).cast("string")))
    return per.unionByName(total.select(*per.columns))


def item_rank(sales_fact: DataFrame, catalog: DataFrame, context: DataFrame,
              measure: str = "sales", k: int = 10) -> DataFrame:
    """Top k (item_group, season) of Y by sales (or units) per selling store.

    Stores are counted per item group.  share is the group's share of the
    division's sales money in Y, to 3 places.
    """
    cat = catalog.select("code", "item_group", "season")
    in_y = _with_context(sales_fact, context).filter(F.col("store_year") == F.col("y"))
    total = in_y.groupBy("division").agg(F.sum("sales").alias("_total"))
    rows = in_y.join(cat, "code", "inner")
    per = (rows.groupBy("division", "item_group", "season")
           .agg(F.sum("sales").alias("_sales"), F.sum("qty").alias("_units")))
    stores = rows.groupBy("division", "item_group").agg(F.countDistinct("store").alias("stores"))
    m = F.col("_sales") if measure == "sales" else F.col("_units").cast("decimal(20,0)")
    out = (per.join(stores, ["division", "item_group"], "inner").join(total, "division", "inner")
           .withColumn("per_store", half_even(F.try_divide(m, F.col("stores").cast("decimal(20,0)")), 2))
           .withColumn("share", half_up(F.try_divide(F.col("_sales"), F.col("_total")), 3)))
    w = Window.partitionBy("division").orderBy(F.col("per_store").desc(), "item_group", "season")
    return (out.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("division", F.col("rank").cast("int"), "item_group", "season", "per_store",
                    "share", F.col("stores").cast("bigint").alias("stores")))


def store_rank(sales_fact: DataFrame, context: DataFrame) -> DataFrame:
    """All stores of a division ranked by unrounded sales where vendor_year is Y."""
    per = (_with_context(sales_fact, context).filter(F.col("vendor_year") == F.col("y"))
           .groupBy("division", "store").agg(F.sum("sales").alias("_s")))
    w = Window.partitionBy("division").orderBy(F.col("_s").desc(), F.col("store"))
    return per.select("division", "store", F.row_number().over(w).cast("int").alias("rank"),
                      half_up(F.col("_s"), 0).alias("sales"))


def price_gap(sales_fact: DataFrame, catalog: DataFrame, prices: DataFrame) -> DataFrame:
    """Store item groups selling on average at least 1 below retail (2 x highest approved price)."""
    cat = catalog.select("code", "item_group")
    avg = (sales_fact.filter(F.col("qty") > 0).join(cat, "code", "inner")
           .groupBy("division", "store", "item_group")
           .agg(F.sum("sales").alias("_s"), F.sum("qty").alias("_q")))
    retail = (prices.filter(F.col("store_price") < 999).join(cat, "code", "inner")
              .groupBy("division", "item_group")
              .agg((2 * F.max("store_price")).cast("decimal(18,2)").alias("retail")))
    out = (avg.join(retail, ["division", "item_group"], "inner")
           .withColumn("avg_price", F.try_divide(F.col("_s").cast("decimal(20,2)"),
                                                 F.col("_q").cast("decimal(20,0)")).cast("decimal(18,6)"))
           .withColumn("gap", (F.col("retail") - F.col("avg_price")).cast("decimal(18,6)")))
    return out.filter(F.col("gap") >= 1).select("division", "store", "item_group", "avg_price",
                                                "retail", "gap")


def store_range_sales(sales_fact: DataFrame, year: int, low: int, high: int) -> DataFrame:
    """A year's sales per division of stores outside [low, high]."""
    return (sales_fact.filter((F.col("store_year") == year) & ~F.col("store").between(low, high))
            .groupBy("division").agg(F.sum("sales").cast("decimal(18,2)").alias("sales")))


def weekly_digest(summary: DataFrame, no_scan_now: DataFrame, no_scan_prev: DataFrame) -> DataFrame:
    """Per division: year to date in thousands, weekly sales per store, stores, no-scan trend."""
    now = no_scan_now.groupBy("division").agg(F.count(F.lit(1)).alias("no_scan"))
    prev = no_scan_prev.groupBy("division").agg(F.count(F.lit(1)).alias("prev_no_scan"))
    out = (summary.select("division", "ytd", "per_store_week", "stores")
           .join(now, "division", "left").join(prev, "division", "left")
           .withColumn("no_scan", F.coalesce("no_scan", F.lit(0)).cast("bigint"))
           .withColumn("prev_no_scan", F.coalesce("prev_no_scan", F.lit(0)).cast("bigint")))
    trend = (F.when(F.col("no_scan") > F.col("prev_no_scan"), F.lit("up"))
             .when(F.col("no_scan") < F.col("prev_no_scan"), F.lit("down")).otherwise(F.lit("same")))
    ytd_k = half_up(F.col("ytd").cast("decimal(20,1)") / F.lit(1000), 1)
    return out.select("division", ytd_k.alias("ytd_k"), "per_store_week", "stores",
                      "no_scan", "prev_no_scan", trend.alias("trend"))
