"""Data checks.  Each returns every violation as rows, never only the first.

Violation rows share one shape, (division, check, key, detail), so a loader
can union them, refuse a division's batch when it has any, and write them
as one quarantine report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline.operators.stock import mixed_groups

VIOLATION_COLUMNS = ("division", "check", "key", "detail")


def _line_key() -> F.Column:
    return F.concat_ws(":", "source_file", F.col("line_no").cast("string"))


def check_division_labels(scan_lines: DataFrame) -> DataFrame:
    """Counted scan lines whose label names no known division."""
    return (scan_lines.filter(~F.col("division_ok"))
            .select(F.lit(None).cast("string").alias("division"), F.lit("division").alias("check"),
                    _line_key().alias("key"), F.col("division_label").alias("detail")))


def check_upc_length(scan_lines: DataFrame) -> DataFrame:
    """Counted scan lines whose trimmed UPC is missing or not 11 characters long."""
    bad = F.col("upc11").isNull() | (F.length("upc11") != 11)
    return (scan_lines.filter(bad)
            .select("division", F.lit("upc_length").alias("check"),
                    _line_key().alias("key"), F.col("upc").alias("detail")))


def check_snapshot_origin(files: DataFrame) -> DataFrame:
    """Snapshot files that do not start at week 1 of their end year."""
    return (files.filter(~F.col("origin_ok"))
            .select("division", F.lit("origin").alias("check"), F.col("source_file").alias("key"),
                    F.col("origin_label").alias("detail")))


def check_snapshot_sequence(files: DataFrame) -> DataFrame:
    """Gaps between consecutive valid snapshots of a division and year, and replays.

    The file list has one row per file, so these windows are small.
    """
    ok = files.filter(F.col("origin_ok"))
    w = Window.partitionBy("division", "end_year").orderBy("end_week", "source_file")
    gaps = (ok.withColumn("_prev", F.coalesce(F.lag("end_week").over(w), F.lit(0)))
            .withColumn("_d", F.col("end_week") - F.col("_prev"))
            .filter(F.col("_d") != 1)
            .select("division", F.lit("week_gap").alias("check"), F.col("source_file").alias("key"),
                    F.col("_d").cast("string").alias("detail")))
    same = Window.partitionBy("division", "end_year", "end_week")
    replays = (ok.withColumn("_n", F.count(F.lit(1)).over(same)).filter(F.col("_n") > 1)
               .select("division", F.lit("replay").alias("check"), F.col("source_file").alias("key"),
                       F.lit(None).cast("string").alias("detail")))
    return gaps.unionByName(replays)


def check_program_identity(moves: DataFrame) -> DataFrame:
    """Assignment id moves in violation shape."""
    return moves.select("division", F.lit("program_identity").alias("check"),
                        F.col("store_program_id").cast("string").alias("key"),
                        F.col("store").cast("string").alias("detail"))


def check_references(parsed_ledger: DataFrame, scan_ok_lines: DataFrame, roster: DataFrame,
                     program_sheet: DataFrame, layouts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Unknown codes, stores and programs, and item groups with mixed attributes."""
    null = F.lit(None).cast("string")
    unknown_code = (parsed_ledger.filter(F.col("code").isNotNull())
                    .join(catalog.select("code"), "code", "left_anti")
                    .select("division", F.lit("unknown_code").alias("check"), F.col("code").alias("key")))
    stores = (parsed_ledger.select("division", "store")
              .unionByName(scan_ok_lines.select("division", "store"))
              .filter(F.col("store").isNotNull())
              .join(roster.select("division", "store"), ["division", "store"], "left_anti")
              .select("division", F.lit("unknown_store").alias("check"),
                      F.col("store").cast("string").alias("key")))
    programs = (program_sheet.select("program_id").join(layouts.select("program_id"), "program_id", "left_anti")
                .select(null.alias("division"), F.lit("unknown_program").alias("check"),
                        F.col("program_id").alias("key")))
    mixed = mixed_groups(catalog).select(null.alias("division"), F.lit("mixed_group").alias("check"),
                                         F.col("item_group").alias("key"))
    return (unknown_code.unionByName(stores).unionByName(programs).unionByName(mixed)
            .distinct().withColumn("detail", null))


def feed_load_audit(scan: DataFrame, counted_lines: DataFrame) -> DataFrame:
    """Per scan source file: rows, lines, repeats, restated, refused and loaded lines."""
    per_file = scan.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))
    versions = (scan.groupBy("source_file", "line_no", "units", "net_amount", "loaded_at")
                .agg(F.count(F.lit(1)).alias("_copies")))
    per_line = (versions.groupBy("source_file", "line_no")
                .agg(F.count(F.lit(1)).alias("_versions")))
    lines = (per_line.groupBy("source_file")
             .agg(F.count(F.lit(1)).alias("lines"),
                  F.count(F.when(F.col("_versions") > 1, F.lit(1))).alias("restated")))
    distinct_versions = versions.groupBy("source_file").agg(F.count(F.lit(1)).alias("_distinct"))
    refused = (counted_lines.filter(~F.col("division_ok") | ~F.length("upc11").eqNullSafe(11))
               .groupBy("source_file").agg(F.count(F.lit(1)).alias("refused")))
    return (per_file.join(lines, "source_file", "left").join(distinct_versions, "source_file", "left")
            .join(refused, "source_file", "left")
            .select("source_file", F.col("rows").cast("bigint"), F.col("lines").cast("bigint"),
                    (F.col("rows") - F.col("_distinct")).cast("bigint").alias("repeats"),
                    F.col("restated").cast("bigint"),
                    F.coalesce("refused", F.lit(0)).cast("bigint").alias("refused"),
                    (F.col("lines") - F.coalesce("refused", F.lit(0))).cast("bigint").alias("loaded")))


def sales_corrections_log(scan: DataFrame) -> DataFrame:
    """Scan lines restated after first load: first and last version and the unit change."""
    versions = scan.select("source_file", "line_no", "units", "net_amount", "loaded_at").distinct()
    agg = (versions.groupBy("source_file", "line_no")
           .agg(F.countDistinct("units", "net_amount").alias("_n"),
                F.count(F.lit(1)).alias("_rows"),
                F.min(F.struct("loaded_at", F.col("units").alias("u"),
                               F.col("net_amount").alias("a"))).alias("_first"),
                F.max(F.struct("loaded_at", F.col("units").alias("u"),
                               F.col("net_amount").alias("a"))).alias("_last")))
    distinct_pairs = (versions.select("source_file", "line_no", "units", "net_amount").distinct()
                      .groupBy("source_file", "line_no").agg(F.count(F.lit(1)).alias("_pairs")))
    return (agg.join(distinct_pairs, ["source_file", "line_no"])
            .filter(F.col("_pairs") >= 2)
            .select("source_file", "line_no",
                    F.col("_first.u").cast("bigint").alias("first_units"),
                    F.col("_last.u").cast("bigint").alias("last_units"),
                    F.col("_first.a").alias("first_amount"), F.col("_last.a").alias("last_amount"),
                    (F.col("_last.u") - F.col("_first.u")).cast("bigint").alias("delta_units")))
