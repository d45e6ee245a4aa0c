"""Daily exports that several divisions share, told apart by store number."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions import is_eleven_digits
from shelfline.operators import facts


def _first_rule(stores: DataFrame, rules: DataFrame, number: str, gives: str) -> DataFrame:
    """Add what the first rule (smallest rule_id) gives whose range holds the store; null if none does."""
    of_feed = rules.select(F.col("feed").alias("_feed"), "rule_id", "low", "high", F.col(gives).alias("_gives"))
    fits = (F.col("feed") == F.col("_feed")) & F.col(number).between(F.col("low"), F.col("high"))
    return (stores.join(of_feed, fits, "left").groupBy(*stores.columns)
            .agg(F.min_by("_gives", "rule_id").alias(gives)))


def route_by_rules(lines: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``new_store`` and ``division`` to lines with (feed, store).

    ``rules`` hold rule_id, feed, kind, low, high, new_store and division.  A ``renumber`` rule turns an
    old store number into the new one, by which a ``route`` rule then names the division.
    Among overlapping ranges the smallest rule_id goes first.  Rules are looked up
    once per store, not per line.
    """
    stores = lines.filter("feed is not null and store is not null").select("feed", "store").distinct()
    renumbered = (_first_rule(stores, rules.filter("kind = 'renumber'"), "store", "new_store")
                  .withColumn("new_store", F.coalesce("new_store", "store")))
    routed = _first_rule(renumbered, rules.filter("kind = 'route'"), "new_store", "division")
    return lines.join(routed, ["feed", "store"], "left")


def counted_lines(feed: DataFrame, rules: DataFrame, settings: DataFrame) -> DataFrame:
    """Lines of a shared export that count, with division, new_store, date, upc11 and refusal ``reason``.

    Repeated lines count once; lines without units or money (0, not null) drop.
    """
    known = settings.select("division", F.lit(True).alias("_known")).distinct()
    lines = (feed.dropDuplicates(["source_file", "line_no"])
             .filter((F.coalesce("qty_sold", F.lit(1)) != 0) & (F.coalesce("amount_sold", F.lit(1)) != 0)))
    read = (route_by_rules(lines, rules).join(known, "division", "left")
            .withColumn("date", F.try_to_date(F.trim("sold_on"), "M/d/yyyy")).withColumn("upc11", F.trim("upc")))
    reason = (F.when(F.col("_known").isNull(), "division").when(F.col("qty_sold").isNull(), "no_units")
              .when(F.col("date").isNull(), "date")
              .when(~F.coalesce(is_eleven_digits(F.col("upc11")), F.lit(False)), "upc_length"))
    return read.withColumn("reason", reason).drop("_known")


def banner_sales(lines: DataFrame, parsed_deliveries: DataFrame, catalog: DataFrame, settings: DataFrame,
                 fiscal_days: DataFrame) -> DataFrame:
    """Sales fact rows of counted lines; a store's old and new number add up.

    These retailers keep the vendor's calendar, so the store's year and week are the vendor's.
    """
    days = fiscal_days.select(F.col("date").alias("day"), F.col("vendor_year").alias("store_year"),
                              F.col("vendor_week").alias("store_week"))
    shaped = lines.select("division", F.col("new_store").alias("store"), F.col("date").alias("day"), "upc11",
                          F.col("amount_sold").alias("net_amount"), F.col("qty_sold").alias("units"), "reason")
    return facts.scan_sales(shaped.join(days, "day", "left"), parsed_deliveries, catalog, settings, fiscal_days)


def banner_quarantine(lines: DataFrame, parsed_deliveries: DataFrame, catalog: DataFrame) -> DataFrame:
    """Counted lines that are refused, with the reason."""
    coded = facts.attach_codes(lines.withColumn("_store", F.col("store")).withColumn("store", F.col("new_store")),
                               parsed_deliveries, catalog)
    reason = F.coalesce("reason", F.when(F.col("code").isNull(), "no_code"))
    return (coded.withColumn("reason", reason).filter("reason is not null")
            .select("feed", "source_file", "line_no", F.col("_store").alias("store"), "upc", "sold_on", "qty_sold",
                    "amount_sold", "division", "new_store", "reason"))
