"""How long deliveries stay in the stores: units leave in the order in which they came.

Deliveries and departures are running totals per store and item group.  Unit n came on the day
by which the total of deliveries first reached n and left on the day by which that of departures
did.  So each delivery is a range of unit numbers, and its last unit's departure is found by
number instead of matching single units.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GROUP = ("division", "store", "item_group")


def sell_through(enriched: DataFrame) -> DataFrame:
    """Per store, item group and day with arrivals: units delivered, gone and remaining, and when the last left.

    Invoices bring units; sales and returned goods (credit memos, whose quantity is negative) take them
    away.  Null quantities count 0, facts without store or date don't count.  A total that falls, as
    after a corrected sale, brings nobody back: only new highs count.  Days are summed before any
    window, so a window holds at most one row per day and group.
    """
    qty = F.coalesce("qty", F.lit(0))
    came = F.when(F.col("kind") == "Invoice", qty).otherwise(0)
    left = F.when(F.col("kind") == "sale", qty).when(F.col("kind") == "Credit Memo", -qty).otherwise(0)
    days = (enriched.filter("store is not null and date is not null").groupBy(*GROUP, "date")
            .agg(F.sum(came).alias("came"), F.sum(left).alias("left")))

    so_far = Window.partitionBy(*GROUP).orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*GROUP).orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    totals = days.withColumn("came", F.sum("came").over(so_far)).withColumn("left", F.sum("left").over(so_far))
    reached = totals.select(
        *GROUP, "date", F.greatest(F.lit(0), F.max("came").over(so_far)).alias("last_unit"),
        F.greatest(F.lit(0), F.coalesce(F.max("came").over(before), F.lit(0))).alias("earlier"),
        F.greatest(F.lit(0), F.max("left").over(so_far)).alias("departed"))

    # Arrivals and departures in one order of unit numbers: the first departure at or above an arrival's
    # last unit took that unit.
    steps = reached.select(*GROUP, "date", "earlier", "last_unit", F.explode(F.array(
        F.struct(F.col("last_unit").alias("unit"), F.lit(None).cast("date").alias("left_on")),
        F.struct(F.col("departed").alias("unit"), F.col("date").alias("left_on")))).alias("step"))
    steps = steps.select(*GROUP, "date", "earlier", "last_unit", "step.*")
    onwards = Window.partitionBy(*GROUP).orderBy("unit").rangeBetween(0, Window.unboundedFollowing)
    whole = Window.partitionBy(*GROUP)
    matched = (steps.withColumn("gone_on", F.min("left_on").over(onwards))
               .withColumn("all_gone", F.max(F.when(F.col("left_on").isNotNull(), F.col("unit"))).over(whole))
               .filter("left_on is null and last_unit > earlier"))
    gone = F.greatest(F.lit(0), F.least("last_unit", "all_gone") - F.col("earlier"))
    last_gone = F.when(F.col("gone_on").isNotNull(), F.greatest("gone_on", "date"))
    return matched.select(
        *GROUP, "date", (F.col("last_unit") - F.col("earlier")).cast("bigint").alias("delivered"), gone.cast("bigint").alias("gone"),
        (F.col("last_unit") - F.col("earlier") - gone).cast("bigint").alias("remaining"), last_gone.alias("last_gone"),
        F.datediff(last_gone, "date").alias("days"))
