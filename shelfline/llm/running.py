"""Running totals within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_start(df: DataFrame, group: str, order: list[str], amount: Column, name: str,
                  parts: int = 1024) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over the rows of the same ``group`` that come before.

    With an amount of 1 this numbers a group's rows 0, 1, 2 and so on without gaps.
    Rows are ordered by a hash of the ``order`` columns first and by those columns
    second.  The hash deals each group out to ``parts`` windows whose totals are added
    up beforehand, so that no task ever holds a whole group.  Rows that are equal in
    all ``order`` columns follow each other in any order.  A null group is a group.
    """
    dealt = df.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts)).cast("int"))
    totals = dealt.groupBy(F.col(group).alias("_group"), F.col("_part").alias("_of")).agg(
        F.sum(amount).alias("_total"))
    earlier = Window.partitionBy("_group").orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_group", "_of", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(group, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    summed = dealt.withColumn(name, F.coalesce(F.sum(amount).over(within), F.lit(0)))
    return (summed.join(offsets, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_of")))
            .withColumn(name, (F.col(name) + F.col("_offset")).cast("long"))
            .drop("_part", "_group", "_of", "_offset"))
