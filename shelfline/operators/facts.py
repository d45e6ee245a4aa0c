"""Fact tables built from the feeds: sales and deliveries.

Both are set-based: a batch of feed lines becomes one row per fact key, and
the keyed merge in ``operators.merge`` folds it into what is stored.  Nothing
here collects rows to the driver; the only broadcasts are the settings (one
row per division) and the fiscal calendar (one row per day).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.functions import season_of_code
from shelfline.sources import scan_feed as scan_src
from shelfline.sources.settings import check_transition, single_season_flag

SALES_KEY = ("division", "store", "date", "upc11")
SALES_COLUMNS = ("division", "store", "date", "upc11", "store_year", "store_week",
                 "vendor_year", "vendor_week", "code", "sales", "qty",
                 "transition_year", "transition_season")

REFUSED_SCAN_COLUMNS = ("source_file", "line_no", "division_label", "division", "store", "day",
                        "upc", "net_amount", "units", "loaded_at", "reason")

DELIVERY_KEY = ("division", "store", "type", "date", "upc", "code", "num")
DELIVERY_COLUMNS = DELIVERY_KEY + ("qty", "transition_year", "transition_season")


def _transition(settings: DataFrame) -> DataFrame:
    return F.broadcast(settings.select(
        "division", F.col("transition_year").cast("int").alias("transition_year"),
        "transition_season"))


def _vendor_calendar(fiscal_days: DataFrame) -> DataFrame:
    return F.broadcast(fiscal_days.select(
        "date", F.col("vendor_year").cast("int").alias("vendor_year"),
        F.col("vendor_week").cast("int").alias("vendor_week")))


# ------------------------------------------------------------- item codes

def store_code_history(parsed_deliveries: DataFrame) -> DataFrame:
    """Per (division, store, upc11): the code of the store's latest delivery of that UPC.

    Ties on the date go to the greatest code.  One row per store and UPC it
    was ever sent - bounded by deliveries, far smaller than the sales.
    """
    return (parsed_deliveries
            .filter(F.col("division").isNotNull() & F.col("store").isNotNull()
                    & F.col("code").isNotNull())
            .select("division", "store", F.substring("upc", 1, 11).alias("upc11"),
                    F.struct("date", "code").alias("_dc"))
            .groupBy("division", "store", "upc11")
            .agg(F.max("_dc").getField("code").alias("_dcode")))


def catalog_codes(catalog: DataFrame) -> DataFrame:
    """Per upc11 the smallest catalog code; bounded by the catalog, so broadcast."""
    return F.broadcast(catalog.groupBy("upc11").agg(F.min("code").alias("_ccode")))


def attach_codes(rows: DataFrame, parsed_deliveries: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``code`` and ``code_source`` to rows keyed by (division, store, upc11).

    The code of the store's latest delivery line whose 12-digit UPC begins
    with the 11 digits (ties: the greatest code), else the smallest catalog
    code with that ``upc11``, else NULL.  The sale date plays no part: a keyed
    lookup, not an as-of join.  Joined straight onto the (aggregated) rows,
    so the rows are read once.  Each task keeps its share of the delivery history, one row per store and UPC,
    in a hash table, so the far more numerous rows need no sorting.
    """
    history = store_code_history(parsed_deliveries).hint("shuffle_hash")
    return (rows.join(history, ["division", "store", "upc11"], "left")
            .join(catalog_codes(catalog), "upc11", "left")
            .withColumn("code", F.coalesce("_dcode", "_ccode"))
            .withColumn("code_source", F.when(F.col("_dcode").isNotNull(), F.lit("delivery"))
                        .when(F.col("_ccode").isNotNull(), F.lit("catalog")))
            .drop("_dcode", "_ccode"))


def resolve_item_codes(keys: DataFrame, parsed_deliveries: DataFrame,
                       catalog: DataFrame) -> DataFrame:
    """Item code of each distinct (division, store, upc11) of ``keys``, and its source."""
    distinct = keys.select("division", "store", "upc11").distinct()
    return (attach_codes(distinct, parsed_deliveries, catalog)
            .select("division", "store", "upc11", "code", F.col("code_source").alias("source")))


# ------------------------------------------------------------- scan sales

def counted_scan_lines(scan: DataFrame, divisions: DataFrame) -> DataFrame:
    """Latest version of every scan line, normalised, with its refusal reason."""
    lines = scan_src.normalise(scan_src.latest_versions(scan), divisions)
    return lines.withColumn("reason", scan_src.refusal_reason())


def scan_sales(lines: DataFrame, parsed_deliveries: DataFrame, catalog: DataFrame,
               settings: DataFrame, fiscal_days: DataFrame) -> DataFrame:
    """Sales fact rows from counted scan lines.

    One row per (division, store, date, upc11): the sum of amounts (NULL if
    any counted amount is NULL) and of units, negatives included.  Keys whose
    UPC resolves to no item code are refused.  Lines are dealt out by store and
    UPC, which spreads a best-selling UPC over its stores and serves both the
    aggregate and the codes attached to it: one shuffle instead of two.
    """
    ok = lines.filter(F.col("reason").isNull()).repartition("division", "store", "upc11")
    facts = (ok.groupBy("division", "store", F.col("day").alias("date"), "upc11")
             .agg(F.sum("net_amount").alias("_amount"),
                  F.count("net_amount").alias("_n_amount"),
                  F.count(F.lit(1)).alias("_n"),
                  F.sum("units").alias("qty"),
                  F.max("store_year").alias("store_year"),
                  F.max("store_week").alias("store_week")))
    facts = (attach_codes(facts, parsed_deliveries, catalog)
             .filter(F.col("code").isNotNull())
             .join(_vendor_calendar(fiscal_days), "date", "left")
             .join(_transition(settings), "division", "inner"))
    return facts.select(
        "division", F.col("store").cast("bigint").alias("store"), "date", "upc11",
        F.col("store_year").cast("int").alias("store_year"),
        F.col("store_week").cast("int").alias("store_week"),
        "vendor_year", "vendor_week", "code",
        F.when(F.col("_n_amount") == F.col("_n"), F.col("_amount")).cast("decimal(18,2)").alias("sales"),
        F.col("qty").cast("bigint").alias("qty"),
        "transition_year", "transition_season")


def judged_scan_lines(lines: DataFrame, parsed_deliveries: DataFrame, catalog: DataFrame) -> DataFrame:
    """Scan lines with the reason they are refused for: a rule broken, or no item code; NULL if none.

    The catalog, which is broadcast, has a code for most UPCs.  Only lines of other UPCs are shuffled to look for a
    delivery to their store.
    """
    listed = lines.join(catalog_codes(catalog), "upc11", "left")
    settled = F.col("reason").isNotNull() | F.col("_ccode").isNotNull()
    others = (listed.filter(~settled).join(store_code_history(parsed_deliveries), ["division", "store", "upc11"], "left")
              .withColumn("reason", F.when(F.col("_dcode").isNull(), F.lit("no_code"))))
    return listed.filter(settled).select(*lines.columns).unionByName(others.select(*lines.columns))


def scan_quarantine(lines: DataFrame, parsed_deliveries: DataFrame, catalog: DataFrame) -> DataFrame:
    """Counted scan lines that are refused, with the reason.

    Lines that break no rule and are in the catalog drop first, so the lines are read once and few are shuffled.
    """
    doubtful = (lines.join(catalog_codes(catalog), "upc11", "left")
                .filter(F.col("reason").isNotNull() | F.col("_ccode").isNull()))
    return (doubtful.join(store_code_history(parsed_deliveries), ["division", "store", "upc11"], "left")
            .withColumn("reason", F.coalesce("reason", F.when(F.col("_dcode").isNull(), F.lit("no_code"))))
            .filter(F.col("reason").isNotNull()).select(*REFUSED_SCAN_COLUMNS))


# ------------------------------------------------------------- deliveries

def _other_season() -> Column:
    """Whether an invoice line carries the opposite season's code of its single-season division (``mode``)."""
    season = season_of_code(F.col("code"))
    return ((F.col("type") == "Invoice")
            & (((F.col("mode") == "fw_season") & (season == "SS"))
               | ((F.col("mode") == "ss_season") & (season == "FW"))))


def season_violations(parsed: DataFrame, settings: DataFrame) -> DataFrame:
    """Invoice lines carrying the opposite season's code in single-season divisions."""
    return (parsed.join(F.broadcast(single_season_flag(settings)), "division", "inner")
            .filter(_other_season())
            .select("division", F.lit("season").alias("check"),
                    F.concat_ws(":", "source_file", F.col("line_no").cast("string")).alias("key"),
                    F.col("code").alias("detail")))


def check_delivery_season(parsed: DataFrame, settings: DataFrame) -> DataFrame:
    return season_violations(parsed, settings).unionByName(check_transition(settings))


def check_credit_sign(parsed: DataFrame) -> DataFrame:
    """Credit memo lines with a positive quantity."""
    return (parsed.filter((F.col("type") == "Credit Memo") & (F.col("qty") > 0))
            .select("division", F.lit("credit_sign").alias("check"),
                    F.concat_ws(":", "source_file", F.col("line_no").cast("string")).alias("key"),
                    F.col("qty").cast("string").alias("detail")))


def check_duplicate_keys(parsed: DataFrame) -> DataFrame:
    """Delivery keys printed on two or more lines of one ledger file."""
    return (parsed.groupBy("source_file", *DELIVERY_KEY)
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("qty").cast("bigint").alias("qty"))
            .filter(F.col("lines") >= 2))


def delivery_quarantine(parsed: DataFrame, settings: DataFrame) -> DataFrame:
    """Parsed lines with the reason they are refused for; NULL if accepted.

    Refused are lines of an unknown division, all lines of a division whose
    transition setting is invalid, and lines that fail the season or
    credit-sign check.  Only settings (one row per division) are joined, so
    the lines are read once and not shuffled.
    """
    modes = F.broadcast(single_season_flag(settings))
    invalid = F.broadcast(check_transition(settings).select("division", F.col("check").alias("_invalid")))
    reason = (F.when(F.col("division").isNull(), F.lit("unknown_division"))
              .when(F.col("_invalid").isNotNull(), F.col("_invalid"))
              .when((F.col("type") == "Credit Memo") & (F.col("qty") > 0), F.lit("credit_sign"))
              .when(_other_season(), F.lit("season")))
    return (parsed.join(modes, "division", "left").join(invalid, "division", "left")
            .withColumn("reason", reason).select(*parsed.columns, "reason"))


def deliveries(parsed: DataFrame, settings: DataFrame, on_duplicate: str = "sum") -> DataFrame:
    """Delivery fact rows: one row per key of the accepted ledger lines.

    Lines of one file with the same key are summed (``on_duplicate='last'``
    keeps the highest line number instead); when several files hold a key,
    the file whose name sorts last supplies the whole value, so re-run files
    correct earlier ones and replaying a file changes nothing.
    """
    accepted = delivery_quarantine(parsed, settings).filter(F.col("reason").isNull())
    if on_duplicate == "last":
        per_file = (accepted.groupBy("source_file", *DELIVERY_KEY)
                    .agg(F.max(F.struct("line_no", "qty")).getField("qty").alias("qty")))
    else:
        per_file = (accepted.groupBy("source_file", *DELIVERY_KEY)
                    .agg(F.sum("qty").alias("qty")))
    per_key = (per_file.groupBy(*DELIVERY_KEY)
               .agg(F.max(F.struct("source_file", "qty")).getField("qty").alias("qty")))
    return (per_key.join(_transition(settings), "division", "inner")
            .select(*DELIVERY_KEY[:1], F.col("store").cast("bigint").alias("store"),
                    *DELIVERY_KEY[2:], F.col("qty").cast("bigint").alias("qty"),
                    "transition_year", "transition_season"))


# ------------------------------------------------------------- snapshots

def accepted_snapshots(files: DataFrame, loaded_weeks: DataFrame | None = None) -> DataFrame:
    """Snapshot files that load, each with the end week of the snapshot before it.

    A file is refused when its origin is not week 1 of its year, when another
    file of the same division and week came first (by name), or when a week
    it covers is already loaded.  ``prev_file``/``prev_week`` name the latest
    earlier accepted snapshot of the same division and year (week 0: none).
    The file list has one row per file, so its window is small.
    """
    ok = files.filter(F.col("origin_ok") & F.col("division").isNotNull()
                      & F.col("end_year").isNotNull() & F.col("end_week").isNotNull())
    first_w = Window.partitionBy("division", "end_year", "end_week").orderBy("source_file")
    ok = ok.withColumn("_r", F.row_number().over(first_w)).filter(F.col("_r") == 1).drop("_r")
    w = Window.partitionBy("division", "end_year").orderBy("end_week")
    out = (ok.withColumn("prev_file", F.lag("source_file").over(w))
           .withColumn("prev_week", F.coalesce(F.lag("end_week").over(w), F.lit(0))))
    if loaded_weeks is not None:
        covered = (out.select("source_file", "division", F.col("end_year").alias("store_year"),
                              F.explode(F.sequence(F.col("prev_week") + 1, F.col("end_week"))).alias("store_week")))
        replay = covered.join(loaded_weeks, ["division", "store_year", "store_week"], "left_semi")
        out = out.join(replay.select("source_file").distinct(), "source_file", "left_anti")
    return out


def held_snapshots(accepted: DataFrame) -> DataFrame:
    """Accepted files that must wait: a week before theirs, in the same division and year, has no file yet.

    ``missing_week`` is the first such week.
    """
    gap = F.when(F.col("prev_week") + 1 < F.col("end_week"), F.col("prev_week") + 1)
    so_far = Window.partitionBy("division", "end_year").orderBy("end_week")
    return (accepted.withColumn("missing_week", F.min(gap).over(so_far)).filter("missing_week is not null")
            .select("source_file", "division", "end_year", "end_week", "missing_week"))


def snapshot_weekly_lines(lines: DataFrame, accepted: DataFrame) -> DataFrame:
    """Per accepted file and (store, upc): change against the previous snapshot.

    A pair's lines follow each other by week, so the line before is the previous
    one if it is of the previous file; a missing file is never bridged.  Pairs only
    in the previous file vanish, unchanged pairs drop, negatives stay.  The file
    list has one row per file, so it is broadcast.
    """
    meta = accepted.select("source_file", "division", "end_year", "end_week", "prev_file", F.lit(True).alias("_wanted"))
    others = (accepted.select(F.col("prev_file").alias("source_file"), "division", "end_year", F.col("prev_week").alias("end_week"))
              .filter("source_file is not null").join(accepted.select("source_file"), "source_file", "left_anti"))
    files = meta.unionByName(others.withColumn("_wanted", F.lit(False)), allowMissingColumns=True)
    last = F.lag(F.struct("source_file", "sales_ytd", "units_ytd")).over(
        Window.partitionBy("division", "end_year", "store", "upc").orderBy("end_week"))
    follows = (F.col("_last.source_file") == F.col("prev_file")) & F.col("store").isNotNull() & F.col("upc").isNotNull()
    return (lines.join(F.broadcast(files), "source_file").withColumn("_last", last).filter("_wanted")
            .withColumn("_ps", F.when(follows, F.col("_last.sales_ytd"))).withColumn("_pu", F.when(follows, F.col("_last.units_ytd")))
            .select("source_file", "division", "end_year", "end_week", "store", "upc",
                    (F.col("sales_ytd") - F.coalesce("_ps", F.lit(0))).cast("decimal(18,2)").alias("sales"),
                    (F.col("units_ytd") - F.coalesce("_pu", F.lit(0))).cast("bigint").alias("qty"))
            .filter((F.col("sales") != 0) | (F.col("qty") != 0)))


def week_end_dates(fiscal_days: DataFrame) -> DataFrame:
    """Last calendar date of each vendor (year, week)."""
    return F.broadcast(fiscal_days.groupBy(
        F.col("vendor_year").cast("int").alias("end_year"),
        F.col("vendor_week").cast("int").alias("end_week")).agg(F.max("date").alias("date")))


def snapshot_sales(weekly: DataFrame, parsed_deliveries: DataFrame, catalog: DataFrame,
                   settings: DataFrame, fiscal_days: DataFrame) -> DataFrame:
    """Sales fact rows from snapshot differences, dated on the last day of the end week."""
    rows = (weekly.join(week_end_dates(fiscal_days), ["end_year", "end_week"], "left")
            .withColumnRenamed("upc", "upc11"))
    rows = (attach_codes(rows, parsed_deliveries, catalog)
            .filter(F.col("code").isNotNull())
            .join(_vendor_calendar(fiscal_days), "date", "left")
            .join(_transition(settings), "division", "inner"))
    return rows.select(
        "division", F.col("store").cast("bigint").alias("store"), "date", "upc11",
        F.col("end_year").alias("store_year"), F.col("end_week").alias("store_week"),
        "vendor_year", "vendor_week", "code",
        F.col("sales").cast("decimal(18,2)").alias("sales"), F.col("qty").cast("bigint").alias("qty"),
        "transition_year", "transition_season")


def snapshot_loaded_weeks(accepted: DataFrame) -> DataFrame:
    """Every week each accepted snapshot covers: after the previous one, up to its end."""
    return accepted.select(
        "division", F.col("end_year").cast("int").alias("store_year"),
        F.explode(F.sequence(F.col("prev_week") + 1, F.col("end_week")).cast("array<int>"))
        .alias("store_week"))


def loaded_weeks(sales_fact: DataFrame, accepted: DataFrame) -> DataFrame:
    """Weeks each division has loaded: weeks of the fact rows plus snapshot coverage."""
    fact_weeks = sales_fact.select("division", "store_year", "store_week")
    return fact_weeks.unionByName(snapshot_loaded_weeks(accepted)).distinct()


def retailer_week_lookup(rows: DataFrame, fiscal_days: DataFrame) -> DataFrame:
    """Rows with (retail_year, retail_week) dated: the week's last day and its vendor week.

    The calendar has one row per day, so the per-week table is bounded and
    broadcast.
    """
    weeks = F.broadcast(fiscal_days.groupBy(
        F.col("retail_year").cast("int").alias("retail_year"),
        F.col("retail_week").cast("int").alias("retail_week"))
        .agg(F.max(F.struct("date", "vendor_year", "vendor_week")).alias("_d"))
        .select("retail_year", "retail_week", F.col("_d.date").alias("date"),
                F.col("_d.vendor_year").cast("int").alias("vendor_year"),
                F.col("_d.vendor_week").cast("int").alias("vendor_week")))
    return rows.join(weeks, ["retail_year", "retail_week"], "left")


def check_previous_snapshot(accepted: DataFrame, stored_sales: DataFrame) -> DataFrame:
    """Snapshots whose previous snapshot week is not the division's latest stored week.

    ``accepted`` holds snapshot files with ``end_year`` and ``prev_week``;
    the latest stored week of a division is the store_week of its latest
    stored sale in that year, before the snapshot's own week.  A snapshot
    without a previous one (week 0) needs no stored sales of its year.
    """
    latest = (stored_sales.join(accepted.select("division", F.col("end_year").alias("store_year"),
                                                "end_week", "source_file"),
                                ["division", "store_year"], "inner")
              .filter(F.col("store_week") < F.col("end_week"))
              .groupBy("source_file")
              .agg(F.max_by("store_week", F.struct("date", "store_week")).alias("_stored_week")))
    stored = F.coalesce(F.col("_stored_week"), F.lit(0))
    return (accepted.join(latest, "source_file", "left")
            .filter(F.col("prev_week") != stored)
            .select("division", F.lit("previous_snapshot").alias("check"),
                    F.col("source_file").alias("key"),
                    F.concat_ws(" ", F.lit("previous"), F.col("prev_week").cast("string"),
                                F.lit("stored"), stored.cast("string")).alias("detail")))
