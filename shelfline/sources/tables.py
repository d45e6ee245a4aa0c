"""Readers for the raw input tables.

Each table lives as Parquet under one root folder (``<root>/<name>.parquet``).
Reads declare nothing beyond the column list they need, so Catalyst prunes
columns and pushes filters into the scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "scan_feed", "ytd_snapshots", "ledger_lines", "stock_corrections",
    "store_roster", "program_sheet", "rack_layouts", "item_catalog",
    "price_sheet", "warehouse_report", "division_settings", "fiscal_days",
    "rack_revisions", "banner_feed", "store_routes", "sales_history",
)


class Tables:
    """Lazy access to the raw tables below ``root``.

    ``overrides`` replaces a table by a DataFrame, which is how tests and
    what-if runs feed their own rows through the same code.
    """

    def __init__(self, spark: SparkSession, root: str,
                 overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self._overrides = dict(overrides or {})
        self._cache: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        if name in self._overrides:
            return self._overrides[name]
        if name not in self._cache:
            self._cache[name] = self.spark.read.parquet(self.path(name))
        return self._cache[name]

    def with_overrides(self, **frames: DataFrame) -> "Tables":
        merged = dict(self._overrides)
        merged.update(frames)
        return Tables(self.spark, self.root, merged)

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_TABLES:
            return self.table(name)
        raise AttributeError(name)

    @cached_property
    def price_divisions(self) -> list[str]:
        """Divisions that have a price column in the price sheet (schema only)."""
        return [c[len("price_"):] for c in self.table("price_sheet").columns
                if c.startswith("price_")]
