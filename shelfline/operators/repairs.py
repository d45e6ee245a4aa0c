"""Repair of scan lines whose UPC lost or gained a digit on its way.

Such lines are refused, though the catalog often tells which item was meant.  A repair is
found once per division and sent UPC; the lines then load as if they had come with the right one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions import division_key


def _only(upc11: Column) -> Column:
    """The one value of a group, or null if it has several."""
    return F.when(F.min(upc11) == F.max(upc11), F.min(upc11))


def upc_repairs(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per division and sent UPC: its repair (null if none or several fit), and the lines, units and sales it holds up.

    ``lines`` are counted scan lines with their reason of refusal.  A sent UPC that is a catalog UPC came with
    its check digit; one of 10 digits lost its first.  Lines are summed before the catalog is looked up.
    """
    sent = (lines.filter((F.col("reason") == "upc_length") & F.col("upc").isNotNull())
            .groupBy("division", F.col("upc11").alias("sent_upc"))
            .agg(F.count("*").alias("lines"), F.sum("units").cast("bigint").alias("units"),
                 F.sum("net_amount").cast("decimal(18,2)").alias("sales")))
    known = catalog.filter("upc11 is not null")
    whole = known.filter("upc is not null").groupBy(F.col("upc").alias("sent_upc")).agg(
        _only(F.col("upc11")).alias("_checked"), F.lit(True).alias("_is_upc"))
    short = (known.filter("length(upc11) = 11").groupBy(F.substring("upc11", 2, 10).alias("sent_upc"))
             .agg(_only(F.col("upc11")).alias("_longer")))
    lost_first = F.when(F.col("sent_upc").rlike("^[0-9]{10}$"), F.col("_longer"))
    return (sent.join(whole, "sent_upc", "left").join(short, "sent_upc", "left")
            .select("division", "sent_upc", F.when(F.col("_is_upc"), F.col("_checked")).otherwise(lost_first).alias("upc11"),
                    "lines", "units", "sales"))


def repaired_feed(latest: DataFrame, repairs: DataFrame) -> DataFrame:
    """Scan lines (the version of each that counts) with the repaired UPC in place of the sent one."""
    known = repairs.filter("upc11 is not null").select(F.col("division").alias("_division"), "sent_upc", F.col("upc11").alias("_repair"))
    sent = (division_key(F.col("division_label")) == F.col("_division")) & (F.trim("upc") == F.col("sent_upc"))
    return latest.join(known, sent, "left").withColumn("upc", F.coalesce("_repair", "upc")).select(*latest.columns)
