"""Restock end to end, on the test tables with racks made large enough to ship."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from shelfline.plans import queries as q
from shelfline.plans.workspace import Workspace
from shelfline.sources.sheets import LAYOUT_COLUMNS
from shelfline.sources.tables import Tables


def test_orders_respect_bucket_store_and_hold_limits(spark, data_dir):
    tables = Tables(spark, f"{data_dir}/sf0.01")
    # Made up for the test: every rack a hundred times its size, so stores have room.
    big = tables.rack_layouts.select(
        "program_id", *[(F.col(c) * 100).cast("decimal(18,2)").alias(c) for c in LAYOUT_COLUMNS])
    run = q.RestockRun(Workspace(spark, tables=tables.with_overrides(rack_layouts=big, rack_revisions=big.limit(0))))
    orders = run.orders.cache()
    assert orders.count() > 0
    settings = {r.division: r for r in tables.division_settings.collect()}
    per_bucket = (orders.groupBy("division", "store", "display_size", "slot")
                  .agg(F.count(F.lit(1)).alias("n")).collect())
    for r in per_bucket:
        assert r.n <= settings[r.division].max_time_replenish
    rooms = {(r.division, r.store): r.room for r in run.room.collect()}
    for r in orders.groupBy("division", "store").agg(F.count(F.lit(1)).alias("n")).collect():
        assert r.n <= max(math.ceil(rooms[(r.division, r.store)]), 0)
    held = run.ws.roster.filter("on_hold").select("division", "store")
    assert orders.join(held, ["division", "store"], "left_semi").count() == 0
    shipped_own = orders.filter(F.col("kind") == "restock").select("division", "item_group")
    elig = run.eligibility.filter(F.col("approved") & F.col("in_stock")).select("division", "item_group")
    assert shipped_own.join(elig, ["division", "item_group"], "left_anti").count() == 0
    # every order line has its reason in the log
    shipped = run.reasons.filter(F.col("shipped_group").isNotNull()).count()
    assert shipped == orders.count()


def test_given_racks_leave_room_for_orders(spark, data_dir):
    run = q.RestockRun(Workspace(spark, f"{data_dir}/sf0.01"))
    assert run.orders.count() > 0 and run.room.filter("room > 0").count() > 0
