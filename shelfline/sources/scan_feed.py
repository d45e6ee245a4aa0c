"""Retailer scan lines (daily and weekly feeds) as delivered.

A line is identified by (source_file, line_no).  A file may be loaded twice
(exact repeats) and a line may be restated later with other units and amount;
the version with the latest ``loaded_at`` counts, ties going to the larger
units.  Normalisation gives each line its division (letters of the label,
lower-cased) and its 11-digit UPC.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.functions import division_key, is_eleven_digits, label_letters

LINE_KEY = ("source_file", "line_no")


def _version_order(columns):
    """Order of a line's versions, best first.

    Latest load, then larger units and amount; the remaining columns (those
    present) only make the order total, so two differing versions never tie.
    """
    rest = [c for c in ("feed", "division_label", "store", "day", "store_year", "store_week", "upc")
            if c in columns]
    return (F.col("loaded_at").desc(), F.col("units").desc(),
            F.col("net_amount").desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in rest])


def latest_versions(scan: DataFrame) -> DataFrame:
    """One row per (source_file, line_no): the version that counts.

    Shuffles once on the line key; versions of one line are few, so the
    per-key sort stays small whatever the skew of other columns.
    """
    return scan.repartition(*LINE_KEY).withColumn("_latest", is_latest(scan.columns)).filter("_latest").drop("_latest")


def _line_window(columns: Sequence[str]) -> Window:
    """The versions of a line, best first.

    Lines are told apart by a hash of file and number, which settles nearly every comparison of a sort without
    looking at the rows.  Lines should be dealt out by LINE_KEY before, to keep the hash out of the shuffle.
    """
    return Window.partitionBy(F.xxhash64(*LINE_KEY), "line_no", "source_file").orderBy(*_version_order(columns))


def is_latest(columns: Sequence[str]) -> Column:
    """Whether a row is the version of its line that counts.

    A running count instead of a row number: Spark would rank by the latter before the shuffle too, which
    sorts whole input splits in memory only to find that few lines have several versions.
    """
    w = _line_window(columns)
    return F.count(F.lit(1)).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)) == 1


def moved_versions(lines: DataFrame, key: Sequence[str]) -> DataFrame:
    """Versions that count no more because a later version of the line has another ``key``."""
    best = F.first(F.struct(*key)).over(_line_window(lines.columns))
    return (lines.repartition(*LINE_KEY).withColumn("_best", best).filter(~F.struct(*key).eqNullSafe(F.col("_best"))).drop("_best"))


def normalise(lines: DataFrame, divisions: DataFrame) -> DataFrame:
    """Add ``division``, ``upc11`` and the two rule flags to scan lines.

    ``divisions`` is the one-column list of known divisions (bounded by the
    number of retail divisions, so it is broadcast).  Lines take the name they
    match there, which spares cleaning their label again.
    """
    known = F.broadcast(divisions.select(F.col("division").alias("_known")).filter("_known <> ''").distinct())
    out = (lines
           .withColumn("upc11", F.trim(F.col("upc")))
           .join(known, label_letters(F.col("division_label")) == F.col("_known"), "left")
           .withColumn("division", F.coalesce("_known", division_key(F.col("division_label"))))
           .withColumn("division_ok", F.col("_known").isNotNull())
           .withColumn("upc_ok", F.coalesce(is_eleven_digits(F.col("upc11")), F.lit(False)))
           .drop("_known"))
    return out


def refusal_reason() -> F.Column:
    """Why a normalised line is refused (NULL when it passes both rules)."""
    return (F.when(~F.col("division_ok"), F.lit("division"))
            .when(~F.col("upc_ok"), F.lit("upc_length")))
