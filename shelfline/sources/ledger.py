"""The vendor's delivery ledger export, one row per printed line.

Heading, total, payment and freight lines are framing; invoice and credit
memo lines become delivery rows.  Each detail line names the customer path
(``CHAIN:ALIAS:XXnnn (NOTE)`` or ``ALIAS:XXnnn``), the memo with the 12-digit
UPC written with a hyphen, and the item as ``CODE (TEXT)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions import code_of_item, first_digits

DELIVERY_TYPES = ("Invoice", "Credit Memo")

PARSED_COLUMNS = ("source_file", "line_no", "division", "store", "type", "date",
                  "upc", "code", "num", "qty")


def alias_of_name(name: F.Column) -> F.Column:
    """Division alias of a customer path: segment 2 of three or more, else segment 1."""
    parts = F.split(name, ":")
    return F.when(F.size(parts) >= 3, parts.getItem(1)).otherwise(parts.getItem(0))


def _alias_key(c: F.Column) -> F.Column:
    return F.lower(F.trim(c))


def alias_table(settings: DataFrame) -> DataFrame:
    """(alias key, division) from the settings; one row per division, broadcast."""
    return F.broadcast(settings.select(_alias_key(F.col("ledger_alias")).alias("_alias"),
                                       F.col("division").alias("_division")))


def resolve_division(ledger: DataFrame, settings: DataFrame) -> DataFrame:
    """One row per distinct customer path with its alias and division (NULL if unknown)."""
    names = (ledger.select("name").filter(F.col("name").isNotNull()).distinct()
             .withColumn("alias", alias_of_name(F.col("name"))))
    return (names.join(alias_table(settings), _alias_key(F.col("alias")) == F.col("_alias"), "left")
            .select("name", "alias", F.col("_division").alias("division")))


def upc_of_memo(memo: F.Column) -> F.Column:
    """12-digit UPC from a memo: first run of digits and hyphens before ' / '.

    NULL unless that run, without hyphens, is exactly 12 digits.
    """
    head = F.substring_index(memo, " / ", 1)
    run = F.regexp_replace(F.regexp_extract(head, "[0-9-]+", 0), "-", "")
    return F.try_element_at(F.regexp_extract_all(run, F.lit("^[0-9]{12}$"), F.lit(0)), F.lit(1))  # finds the run once, a condition twice


def parse_ledger(ledger: DataFrame, settings: DataFrame) -> DataFrame:
    """Delivery and credit rows of the ledger with division, store, UPC and code.

    Repeated and re-run lines all stay; that is for the loader to settle.
    """
    rows = (ledger
            .filter(F.col("txn_type").isin(*DELIVERY_TYPES))
            .withColumn("upc", upc_of_memo(F.col("memo")))
            .filter(F.col("upc").isNotNull()))
    parsed = (rows
              .withColumn("_alias_name", _alias_key(alias_of_name(F.col("name"))))
              .join(alias_table(settings), F.col("_alias_name") == F.col("_alias"), "left")
              .select(
                  "source_file", "line_no",
                  F.col("_division").alias("division"),
                  first_digits(F.col("name")).alias("store"),
                  F.col("txn_type").alias("type"),
                  F.try_to_date(F.col("txn_date"), "M/d/yyyy").alias("date"),
                  "upc",
                  code_of_item(F.col("item")).alias("code"),
                  "num",
                  F.col("qty").cast("bigint").alias("qty")))
    return parsed
