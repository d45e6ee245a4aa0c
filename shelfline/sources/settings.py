"""Per-division settings: season mode, look-back, space thresholds and limits.

One row per division.  The table is bounded by the number of retail divisions
(tens), so joins against it are broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The four season-mode flags and the names the reports use for them.
SEASON_MODES = (
    ("fw_season", "FW_Season"),
    ("ss_season", "SS_Season"),
    ("rolling_ss_fw", "Rolling_SS_FW"),
    ("rolling_fw_ss", "Rolling_FW_SS"),
)

# Valid (transition_season, mode flag) pairs.
VALID_TRANSITIONS = (
    ("FW", "fw_season"),
    ("SS", "ss_season"),
    ("FW", "rolling_ss_fw"),
    ("SS", "rolling_fw_ss"),
)


def mode_flag_count(settings: DataFrame):
    return sum(F.coalesce(F.col(flag), F.lit(False)).cast("int") for flag, _ in SEASON_MODES)


def season_mode_column():
    expr = None
    for flag, name in SEASON_MODES:
        expr = (F.when(F.col(flag), F.lit(name)) if expr is None
                else expr.when(F.col(flag), F.lit(name)))
    return expr


def check_season_mode(settings: DataFrame) -> DataFrame:
    """Divisions whose settings do not set exactly one season mode."""
    n = mode_flag_count(settings)
    return (settings.select("division", n.alias("n"))
            .filter(F.col("n") != 1)
            .select("division", F.lit("season_mode").alias("check"),
                    F.col("division").alias("key"),
                    F.col("n").cast("string").alias("detail")))


def valid_settings(settings: DataFrame) -> DataFrame:
    """All settings columns of divisions with exactly one season mode, plus ``season_mode``."""
    return (settings.filter(mode_flag_count(settings) == 1)
            .withColumn("season_mode", season_mode_column()))


def load_settings(settings: DataFrame) -> DataFrame:
    """The published, typed settings row per valid division."""
    return valid_settings(settings).select(
        "division", "season_mode",
        F.col("transition_year").cast("int").alias("transition_year"),
        "transition_season",
        F.col("ay_time").cast("int").alias("ay_time"),
        F.col("max_time_replenish").cast("int").alias("max_time_replenish"),
        F.col("return_percentage").cast("decimal(6,2)").alias("return_percentage"),
        F.col("ghost_sales_month").cast("int").alias("ghost_sales_month"),
        F.col("ghost_deliv_month").cast("int").alias("ghost_deliv_month"),
        F.col("week_lag").cast("int").alias("week_lag"),
    )


def single_season_flag(settings: DataFrame) -> DataFrame:
    """(division, mode) for divisions whose only flag is fw_season or ss_season."""
    return (valid_settings(settings)
            .filter(F.col("fw_season") | F.col("ss_season"))
            .select("division", F.when(F.col("fw_season"), "fw_season")
                    .otherwise("ss_season").alias("mode")))


def check_transition(settings: DataFrame) -> DataFrame:
    """Divisions whose (transition_season, mode) is not a valid pair.

    A pair is valid when the transition season matches and that mode's flag
    is set; a second flag is reported by ``check_season_mode`` instead.
    """
    ok = F.lit(False)
    for season, flag in VALID_TRANSITIONS:
        ok = ok | ((F.col("transition_season") == season) & F.coalesce(F.col(flag), F.lit(False)))
    return (settings.filter(~ok)
            .select("division", F.lit("transition").alias("check"),
                    F.col("division").alias("key"), F.lit(None).cast("string").alias("detail")))


def from_key_values(sheet: DataFrame, keys: list[str]) -> DataFrame:
    """A key/value settings sheet (division, setting, value) as one wide row per division.

    ``keys`` names the settings to keep, in order; a pivot needs them listed.
    Values stay text here; ``load_settings`` types them.
    """
    return (sheet.groupBy("division").pivot("setting", keys)
            .agg(F.first("value", ignorenulls=True)))
