"""Incremental loading of the daily scan feed.

A daily feed is reloaded from the latest stored day on, so that a partly
loaded day is completed rather than duplicated.  The high-water mark is one
aggregate per division (tens of rows), broadcast back to the new lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions import division_key


def since_last_load(scan: DataFrame, settings: DataFrame, cutoff: str) -> DataFrame:
    """New daily lines (loaded at or after ``cutoff``) on or after the division's last stored day.

    Stored lines are those loaded before ``cutoff``.  A division with no
    stored line keeps all its new lines.  One row per (source_file, line_no).
    """
    known = F.broadcast(settings.select(F.col("division").alias("_d")))
    at = F.to_timestamp(F.lit(cutoff))
    daily = (scan.filter(F.col("feed") == "daily_scan")
             .withColumn("division", division_key(F.col("division_label")))
             .join(known, F.col("division") == F.col("_d"), "inner").drop("_d"))
    stored = (daily.filter(F.col("loaded_at") < at)
              .groupBy("division").agg(F.max("day").alias("_last")))
    new = daily.filter(F.col("loaded_at") >= at)
    return (new.join(F.broadcast(stored), "division", "left")
            .filter(F.col("_last").isNull() | (F.col("day") >= F.col("_last")))
            .select("source_file", "line_no", "division", "day")
            .dropDuplicates(["source_file", "line_no"]))
