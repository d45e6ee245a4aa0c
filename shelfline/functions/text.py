"""Text rules of the feeds: division labels, UPCs, item codes and hold notes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Store notes that put a store on shipping hold.  Matched exactly: case and
# spaces matter, so 'do not ship' or 'TEMP HOLD ' are not holds.
HOLD_NOTES = (
    "TEMP HOLD",
    "CLOSED",
    " CLOSED",
    "DO NOT SHIP",
    "MASKS ONLY",
    " MASKS ONLY",
    "CALL IN ONLY",
    "CALL INS ONLY",
    "CALL IN ONLY, NO DRESSES",
    "CALL INS ONLY, NO DRESSES",
)

# Categories left out of delivered and credited stock.
STOCK_EXCLUDED = ("Accessory", "GM", "Scrub", "Rack")
# Categories left out of sold stock (scrubs do count as sold).
SALES_EXCLUDED = ("Accessory", "GM", "Rack")
# Categories outside the "core" sales reports.
CORE_EXCLUDED = ("Accessory", "GM", "Scrub")


def label_letters(label: Column) -> Column:
    """The letters of a feed label in lower case."""
    return F.lower(F.regexp_replace(label, "[^A-Za-z]", ""))


def division_key(label: Column) -> Column:
    """Division name from a feed label: letters only, lower case; NULL if none left."""
    letters = label_letters(label)
    return F.when(letters != F.lit(""), letters)


def is_eleven_digits(c: Column) -> Column:
    """True when the text is exactly 11 digits (NULL stays NULL)."""
    return c.rlike("^[0-9]{11}$")


def code_of_item(item: Column) -> Column:
    """Item code: the text of ``item`` up to its first space."""
    return F.substring_index(item, " ", 1)


def first_digits(c: Column) -> Column:
    """The first run of digits in ``c`` as a number; NULL when there is none."""
    return F.regexp_extract(c, "[0-9]+", 0).try_cast("bigint")


def season_of_code(code: Column) -> Column:
    """Season suffix of a code: the text after its last '-'."""
    return F.substring_index(code, "-", -1)
