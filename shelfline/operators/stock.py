"""Stock on hand per store and item group, and what is derived from it.

Stock = deliveries + credits - sales + adjustments, over the facts that count
under the division's season mode and look-back.  Everything is one
``groupBy`` of a union of the three fact kinds, so stock takes one shuffle on
(division, store, item_group) however many fact tables feed it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions import SALES_EXCLUDED, STOCK_EXCLUDED, safe_ratio
from shelfline.sources.sheets import layout_capacities

STOCK_KEY = ("division", "store", "item_group")
ON_HAND_COLUMNS = ("division", "store", "item_group", "display_size", "season", "case_size",
                   "deliveries", "credit", "total_sales", "adjustment", "on_hand", "case_qty")

ENRICH_COLUMNS = ("kind", "division", "store", "date", "code", "qty", "item_group", "season",
                  "category", "display_size", "case_size")


def _catalog_attrs(catalog: DataFrame) -> DataFrame:
    return catalog.select("code", "item_group", "season", "category", "display_size",
                          F.col("case_size").cast("int").alias("case_size"))


def fact_rows(sales_fact: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Sales (kind 'sale') and deliveries (kind = type) in one shape, with transition."""
    sales = sales_fact.select(F.lit("sale").alias("kind"), "division", "store", "date", "code",
                              "qty", "transition_year", "transition_season")
    dels = deliveries.select(F.col("type").alias("kind"), "division", "store", "date", "code",
                             "qty", "transition_year", "transition_season")
    return sales.unionByName(dels)


def enrich_facts(facts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Facts with catalog attributes by exact code; unknown codes drop.

    The catalog is bounded by the number of items, so Spark's size check
    broadcasts it; the facts are never shuffled for this join.
    """
    return facts.join(_catalog_attrs(catalog), "code", "inner")


def _allowed_seasons(kind: F.Column, mode: F.Column, t: F.Column) -> F.Column:
    """Whether (season, transition_year, transition_season) counts for the mode."""
    s, ty, ts = F.col("season"), F.col("transition_year"), F.col("transition_season")
    is_sale = kind == "sale"

    def trio(season, year, tseason):
        return (s == season) & (ty == year) & (ts == tseason)

    fw = trio("FW", t, "FW") | (is_sale & trio("SS", t, "FW"))
    ss = trio("SS", t, "SS") | (is_sale & trio("FW", t, "SS"))
    rolling_ss_fw = trio("SS", t, "SS") | trio("FW", t, "FW")
    rolling_fw_ss = trio("SS", t, "SS") | trio("FW", t - 1, "FW")
    return (F.when(mode == "FW_Season", fw)
            .when(mode == "SS_Season", ss)
            .when(mode == "Rolling_SS_FW", rolling_ss_fw)
            .when(mode == "Rolling_FW_SS", rolling_fw_ss)
            .otherwise(F.lit(False)))


def season_window(enriched: DataFrame, deliveries: DataFrame, valid_settings: DataFrame) -> DataFrame:
    """Enriched facts of valid divisions with ``counts``: does the fact count toward stock?

    A fact counts when dated on or after 1 January of (year of the division's
    latest delivery - ay_time) and its season is AY or allowed by the mode.
    """
    latest = deliveries.groupBy("division").agg(F.max("date").alias("_latest"))
    conf = F.broadcast(valid_settings.select(
        "division", "season_mode", F.col("transition_year").alias("_t"), "ay_time")
        .join(latest, "division", "left"))
    start = F.make_date(F.year("_latest") - F.col("ay_time"), F.lit(1), F.lit(1))
    counts = (F.coalesce(F.col("date") >= start, F.lit(False))
              & ((F.col("season") == "AY")
                 | F.coalesce(_allowed_seasons(F.col("kind"), F.col("season_mode"), F.col("_t")),
                              F.lit(False))))
    return (enriched.join(conf, "division", "inner")
            .withColumn("counts", counts)
            .drop("season_mode", "_t", "ay_time", "_latest"))


def mixed_groups(catalog: DataFrame) -> DataFrame:
    """Item groups with more than one case size, season or display size."""
    return (catalog.groupBy("item_group")
            .agg(F.countDistinct("case_size").alias("_cs"), F.countDistinct("season").alias("_s"),
                 F.countDistinct("display_size").alias("_ds"))
            .filter((F.col("_cs") > 1) | (F.col("_s") > 1) | (F.col("_ds") > 1))
            .select("item_group"))


def group_attributes(catalog: DataFrame) -> DataFrame:
    """display_size, season and case_size of every item group that has one of each."""
    return (catalog.join(mixed_groups(catalog), "item_group", "left_anti")
            .groupBy("item_group")
            .agg(F.first("display_size").alias("display_size"), F.first("season").alias("season"),
                 F.first("case_size").cast("int").alias("case_size")))


def adjustment_totals(adjustments: DataFrame) -> DataFrame:
    """All-time adjustment per (division, store, item_group)."""
    return adjustments.groupBy(*STOCK_KEY).agg(F.sum("qty").alias("adjustment"))


def last_dates() -> list[Column]:
    """Aggregates: last sale and last invoice or credit of a group, over all its facts.  Facts without a store have none."""
    dated = F.when(F.col("store").isNotNull(), F.col("date"))
    return [F.max(F.when(F.col("kind") == "sale", dated)).alias("last_sale"),
            F.max(F.when(F.col("kind").isin("Invoice", "Credit Memo"), dated)).alias("last_delivery")]


def on_hand(windowed: DataFrame, adjustments: DataFrame, catalog: DataFrame, dated: bool = False) -> DataFrame:
    """Stock per (division, store, item_group) in units and cases.

    ``windowed`` is ``season_window`` output; only counting facts enter.
    A row exists when the group has a counting invoice or credit memo of a
    stocked category; groups with mixed attributes are left out.  ``dated`` adds the
    ``last_dates`` of each group, found in the same pass.
    """
    rows = windowed if dated else windowed.filter(F.col("counts"))
    dates = last_dates() if dated else []
    stocked = ~F.col("category").isin(*STOCK_EXCLUDED)
    sold = ~F.col("category").isin(*SALES_EXCLUDED)
    inv = F.col("counts") & (F.col("kind") == "Invoice") & stocked
    cred = F.col("counts") & (F.col("kind") == "Credit Memo") & stocked
    sale = F.col("counts") & (F.col("kind") == "sale") & sold
    parts = (rows.groupBy(*STOCK_KEY)
             .agg(F.sum(F.when(inv, F.col("qty"))).alias("deliveries"),
                  F.sum(F.when(cred, F.col("qty"))).alias("credit"),
                  F.sum(F.when(sale, F.col("qty"))).alias("total_sales"),
                  F.max(inv | cred).alias("_has_delivery"), *dates)
             .filter(F.col("_has_delivery")))
    adj = adjustment_totals(adjustments)
    out = (parts.join(group_attributes(catalog), "item_group", "inner")
           .join(adj, list(STOCK_KEY), "left"))
    deliveries_ = F.coalesce("deliveries", F.lit(0)).cast("bigint")
    credit = F.coalesce("credit", F.lit(0)).cast("bigint")
    total_sales = F.coalesce("total_sales", F.lit(0)).cast("bigint")
    adjustment = F.coalesce("adjustment", F.lit(0)).cast("bigint")
    out = out.select(*STOCK_KEY, "display_size", "season", "case_size",
                     deliveries_.alias("deliveries"), credit.alias("credit"),
                     total_sales.alias("total_sales"), adjustment.alias("adjustment"),
                     *(["last_sale", "last_delivery"] if dated else []))
    return with_case_qty(out)


def with_case_qty(rows: DataFrame) -> DataFrame:
    """(Re)compute on_hand and case_qty from the four stock parts."""
    on_hand_ = (F.col("deliveries") + F.col("credit") - F.col("total_sales") + F.col("adjustment"))
    out = rows.withColumn("on_hand", on_hand_.cast("bigint"))
    cases = F.round(F.col("on_hand").cast("decimal(20,0)") / F.col("case_size").cast("decimal(10,0)"), 2)
    return out.withColumn(
        "case_qty",
        F.when(F.col("on_hand") <= 0, F.lit(0)).otherwise(cases).cast("decimal(18,2)"))


def apply_adjustments(stock: DataFrame, extra: DataFrame) -> DataFrame:
    """Stock after appending ``extra`` adjustment rows (division, store, item_group, qty).

    Adjustments are summed over all time with no filter and never create a
    stock row, so appending some only moves the adjustment of existing rows:
    one join of the stock table with the (small) new rows, instead of
    aggregating every fact again.
    """
    add = extra.groupBy(*STOCK_KEY).agg(F.sum("qty").alias("_extra"))
    rows = (stock.join(add, list(STOCK_KEY), "left")
            .withColumn("adjustment",
                        (F.col("adjustment") + F.coalesce("_extra", F.lit(0))).cast("bigint"))
            .drop("_extra", "on_hand", "case_qty"))
    return with_case_qty(rows).select(*stock.columns)


# ------------------------------------------------------------- derived views

def high_returns(stock: DataFrame, settings: DataFrame) -> DataFrame:
    """On-hand rows whose return ratio -credit/deliveries reaches the division's limit.

    With no deliveries the ratio is NULL, and the row is high when credit is negative.
    """
    limit = F.broadcast(settings.select("division", F.col("return_percentage").alias("_limit")))
    ratio = F.when(F.col("deliveries") != 0,
                   F.try_divide((-F.col("credit")).cast("decimal(20,0)"),
                                F.col("deliveries").cast("decimal(20,0)")))
    high = F.coalesce(F.col("return_ratio") >= F.col("_limit"),
                      (F.col("deliveries") == 0) & (F.col("credit") < 0))
    return (stock.join(limit, "division", "inner")
            .withColumn("return_ratio", ratio.cast("decimal(18,6)"))
            .withColumn("_high", high)
            .filter(F.col("_high"))
            .drop("_limit", "_high"))


def low_return_rows(stock: DataFrame, settings: DataFrame) -> DataFrame:
    """On-hand rows below the division's return limit (what restocking may use)."""
    return stock.join(high_returns(stock, settings).select(*STOCK_KEY), list(STOCK_KEY), "left_anti")


def active_capacity(assignments: DataFrame, layouts: DataFrame) -> DataFrame:
    """Summed capacity per (division, store, display_size, slot) over ACTIVE assignments."""
    active = assignments.filter(F.col("activity") == "ACTIVE").select("division", "store", "program_id")
    return (active.join(layout_capacities(layouts), "program_id", "inner")
            .groupBy("division", "store", "display_size", "slot")
            .agg(F.sum("capacity").cast("decimal(18,2)").alias("capacity")))


def inventory_age(dated_stock: DataFrame, assignments: DataFrame, layouts: DataFrame) -> DataFrame:
    """On-hand rows with last sale, last delivery, rack space and fill."""
    space = (active_capacity(assignments, layouts)
             .groupBy("division", "store", "display_size")
             .agg(F.sum("capacity").alias("_space")))
    out = (dated_stock.join(space, ["division", "store", "display_size"], "left")
           .withColumn("space", F.coalesce("_space", F.lit(0)).cast("decimal(18,2)"))
           .drop("_space"))
    fill = F.when(F.col("space") != 0, F.try_divide(F.col("case_qty"), F.col("space")))
    return (out.withColumn("fill", fill.cast("decimal(18,6)"))
            .select(*ON_HAND_COLUMNS, "last_sale", "last_delivery", "space", "fill"))


def ghost_candidates(aged: DataFrame, settings: DataFrame, as_of: str) -> DataFrame:
    """Stock on the books that long has not sold and long has not been delivered."""
    conf = F.broadcast(settings.select("division", "ghost_sales_month", "ghost_deliv_month"))
    day = F.to_date(F.lit(as_of))
    return (aged.join(conf, "division", "inner")
            .filter(F.col("last_sale").isNotNull() & (F.col("case_qty") != 0) & (F.col("on_hand") >= 0)
                    & (F.col("last_sale") <= F.add_months(day, -F.col("ghost_sales_month")))
                    & (F.col("last_delivery") <= F.add_months(day, -F.col("ghost_deliv_month"))))
            .select(*ON_HAND_COLUMNS, "last_sale", "last_delivery"))


def adjustment_id(kind: F.Column, division: F.Column, store: F.Column, item_group: F.Column,
                  date: F.Column) -> F.Column:
    """Stable id of a generated adjustment: a hash of its source and natural key.

    Re-running a job regenerates the same ids, so an anti-join on the id keeps
    appends idempotent.
    """
    return F.xxhash64(kind, division, store.cast("string"), item_group, date.cast("string"))


def ghost_write_offs(candidates: DataFrame, as_of: str) -> DataFrame:
    """One adjustment of -on_hand per candidate, effective on its last sale."""
    return candidates.select(
        "division", "store", "item_group", F.lit("ghost").alias("kind"),
        (-F.col("on_hand")).cast("bigint").alias("qty"),
        F.col("last_sale").alias("effective_date"),
        F.to_date(F.lit(as_of)).alias("date_created"))


def write_offs_as_adjustments(write_offs: DataFrame) -> DataFrame:
    """Write-offs in the shape of the adjustments table, with stable ids."""
    return write_offs.select(
        adjustment_id(F.col("kind"), F.col("division"), F.col("store"), F.col("item_group"),
                      F.col("effective_date")).alias("entry_id"),
        "division", "kind", "store", "item_group", "qty", "date_created", "effective_date",
        F.lit("ghost inventory write-off").alias("reason"))


def no_scan_in_season(stock: DataFrame, enriched_deliveries: DataFrame, as_of: str,
                      deliveries: DataFrame | None = None) -> DataFrame:
    """Groups with stock, no counted sales and no delivery in the division's last 21 days.

    The 21 days end at, and include, the division's latest delivery date
    (taken from ``deliveries``, the whole delivery table, when given).
    ``last_shipped`` is the group's latest delivery of any type.
    """
    source = deliveries if deliveries is not None else enriched_deliveries
    latest = F.broadcast(source.groupBy("division").agg(F.max("date").alias("_latest")))
    per_group = (enriched_deliveries.join(latest, "division", "inner")
                 .groupBy(*STOCK_KEY)
                 .agg(F.max("date").alias("last_shipped"),
                      F.max(F.col("date").between(F.date_sub("_latest", 20), F.col("_latest")))
                      .alias("_recent")))
    day = F.to_date(F.lit(as_of))
    weeks = F.round(F.datediff(day, F.col("last_shipped")).cast("decimal(10,0)") / F.lit(7), 0)
    return (stock.filter(F.col("total_sales") == 0)
            .join(per_group, list(STOCK_KEY), "left")
            .filter(~F.coalesce(F.col("_recent"), F.lit(False)))
            .withColumn("weeks", weeks.cast("int"))
            .select(*ON_HAND_COLUMNS, "last_shipped", "weeks"))


def no_scan_initial_display(stock: DataFrame) -> DataFrame:
    """Stores whose on-hand rows show no sales at all."""
    return (stock.groupBy("division", "store")
            .agg(F.sum("total_sales").alias("_sold"), F.count(F.lit(1)).alias("groups"),
                 F.sum("on_hand").cast("bigint").alias("on_hand"))
            .filter(F.col("_sold") == 0)
            .select("division", "store", "groups", "on_hand"))


def size_buildup(enriched: DataFrame, stock: DataFrame, catalog: DataFrame,
                 assignments: DataFrame, layouts: DataFrame) -> DataFrame:
    """Share of large-size, all-year stock per store and group.

    l_units = delivered (Invoice) minus sold units of size-L, season-AY codes;
    both must exist.  share = l_units / on_hand (2 places, half up);
    case_share = l_units / case_size / carded space.  Rows with share strictly
    between 0 and 1 stay.
    """
    large = catalog.filter((F.col("size") == "L") & (F.col("season") == "AY")).select("code")
    facts = enriched.join(large, "code", "left_semi")
    parts = (facts.groupBy(*STOCK_KEY)
             .agg(F.sum(F.when(F.col("kind") == "Invoice", F.col("qty"))).alias("_in"),
                  F.sum(F.when(F.col("kind") == "sale", F.col("qty"))).alias("_out"))
             .filter(F.col("_in").isNotNull() & F.col("_out").isNotNull())
             .withColumn("l_units", (F.col("_in") - F.col("_out")).cast("bigint")))
    carded = (active_capacity(assignments, layouts).filter(F.col("display_size") == "Carded")
              .groupBy("division", "store").agg(F.sum("capacity").alias("_carded")))
    out = (parts.join(stock.select(*STOCK_KEY, "on_hand", "case_size"), list(STOCK_KEY), "inner")
           .join(carded, ["division", "store"], "left"))
    share = F.when(F.col("on_hand") != 0, F.round(
        F.col("l_units").cast("decimal(20,0)") / F.col("on_hand").cast("decimal(20,0)"), 2))
    space = F.coalesce(F.col("_carded"), F.lit(0))
    case_share = F.when(space != 0, F.try_divide(
        F.col("l_units").cast("decimal(20,0)") / F.col("case_size").cast("decimal(10,0)"),
        space.cast("decimal(18,2)")))
    return (out.withColumn("share", share.cast("decimal(18,2)"))
            .withColumn("case_share", case_share.cast("decimal(18,6)"))
            .filter((F.col("share") > 0) & (F.col("share") < 1))
            .select(*STOCK_KEY, "l_units", "share", "case_share"))
