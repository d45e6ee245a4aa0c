"""Stock and racks month by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline.sources.sheets import layout_capacities

GROUP = ("division", "store", "item_group")


def stock_by_month(enriched: DataFrame, corrections: DataFrame) -> DataFrame:
    """Book stock per store, item group and month that saw a movement.

    ``closing`` is ``opening`` plus deliveries, returns (negative) and corrections, less sales, and
    opens the group's next month.  Stock may be negative.  Undated movements form a first row
    with a null month.
    """
    kind, qty = F.col("kind"), F.col("qty")
    moved = enriched.select(*GROUP, F.trunc("date", "month").alias("month"), *[
        F.when(kind == of, qty).alias(name)
        for name, of in (("delivered", "Invoice"), ("returned", "Credit Memo"), ("sold", "sale"))])
    corrected = corrections.select(*GROUP, F.trunc("effective_date", "month").alias("month"),
                                   F.col("qty").alias("corrected"))
    parts = ("delivered", "returned", "sold", "corrected")
    monthly = (moved.unionByName(corrected, allowMissingColumns=True).groupBy(*GROUP, "month")
               .agg(*[F.coalesce(F.sum(p), F.lit(0)).cast("bigint").alias(p) for p in parts]))
    change = F.col("delivered") + F.col("returned") - F.col("sold") + F.col("corrected")
    so_far = Window.partitionBy(*GROUP).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return (monthly.withColumn("closing", F.sum(change).over(so_far))
            .select(*GROUP, "month", (F.col("closing") - change).alias("opening"), *parts, "closing"))


def monthly_space(history: DataFrame, layouts: DataFrame, first: object, last: object) -> DataFrame:
    """Rack space per store, month and display size, by the racks on each month's last day.

    ``first`` and ``last`` are the first days of the months to cover.
    """
    following = F.lead("date_updated").over(Window.partitionBy("store_program_id").orderBy("date_updated"))
    start = F.greatest(F.trunc("date_updated", "month"), F.lit(first))
    end = F.least(F.coalesce(F.add_months(F.trunc("_next", "month"), -1), F.lit(last)), F.lit(last))
    months = F.when(start <= end, F.sequence(start, end, F.expr("interval 1 month")))
    sizes = layout_capacities(layouts).groupBy("program_id", "display_size").agg(F.sum("capacity").alias("space"))
    return (history.withColumn("_next", following).filter(F.col("activity") == "ACTIVE")
            .select("division", "store", "program_id", F.explode(months).alias("month"))
            .join(sizes, "program_id").select("division", "store", "month", "display_size", "space"))


def rack_productivity(sales_fact: DataFrame, catalog: DataFrame, history: DataFrame, layouts: DataFrame) -> DataFrame:
    """Units, sales and sales per case of rack space, per store, month and display size.

    Racks count as they stood on the month's last day.  Rows need space or sales; sales of
    unknown codes drop.
    """
    key = ("division", "store", "month", "display_size")
    first, last = sales_fact.agg(F.trunc(F.min("date"), "month"), F.trunc(F.max("date"), "month")).first()
    sold = (sales_fact.join(catalog.select("code", "display_size"), "code")
            .select("division", "store", F.trunc("date", "month").alias("month"), "display_size",
                    F.col("qty").alias("units"), "sales", F.lit(True).alias("_sold")))
    space = monthly_space(history, layouts, first, last)
    rows = (sold.unionByName(space, allowMissingColumns=True).groupBy(*key)
            .agg(F.coalesce(F.sum("space"), F.lit(0)).cast("decimal(18,2)").alias("space"),
                 F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units"),
                 F.coalesce(F.sum("sales"), F.lit(0)).cast("decimal(18,2)").alias("sales"),
                 F.max("_sold").alias("_sold"))
            .filter((F.col("space") > 0) | F.col("_sold")))
    per_case = F.round(F.try_divide("sales", "space"), 6).cast("decimal(18,6)")
    return rows.select(*key, "space", "units", "sales", per_case.alias("sales_per_case"))
