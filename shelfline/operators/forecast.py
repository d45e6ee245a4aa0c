"""Units that each division will sell of each item group in the weeks to come.

The forecast lies between a group's weekly average over the last year and that over the last
quarter.  How far it leans to the quarter is learned per division: the same forecast is made for
earlier four-week periods, whose sales are known, and the lean with the least squared error is taken.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

YEAR_WEEKS = 52
QUARTER_WEEKS = 13
WEEKS_AHEAD = 4
# Earlier periods that the lean is learned from.
PAST_PERIODS = 6


def forecast_units(enriched: DataFrame, cutoff: str) -> DataFrame:
    """Forecast and actual units per division, item group and week, for four weeks from ``cutoff`` on.

    Groups are those with a sale in the division in the 364 days before ``cutoff``; weeks without sales
    count 0, and so do negative averages.  Nothing dated from ``cutoff`` on reaches the forecast.  All sums
    the lean comes from are whole numbers, so the same facts give the same forecast in any order.
    """
    start = F.to_date(F.lit(cutoff))
    weekly = (enriched.filter((F.col("kind") == "sale") & F.col("date").isNotNull())
              .groupBy("division", "item_group", F.floor(F.datediff("date", start) / 7).alias("week"))
              .agg(F.sum(F.coalesce("qty", F.lit(0))).alias("units"))
              .filter(F.col("week") < WEEKS_AHEAD))

    # Period p starts 4p weeks before the cutoff; period 0 is the one to forecast.  A fixed number of
    # copies of the weekly sums, which are far fewer than the facts.
    since = F.col("week") + WEEKS_AHEAD * F.col("period")
    ahead = [F.sum(F.when(since == n, F.col("units")).otherwise(0)).alias(f"week_{n}") for n in range(WEEKS_AHEAD)]
    periods = (weekly.withColumn("period", F.explode(F.sequence(F.lit(0), F.lit(PAST_PERIODS))))
               .filter(since.between(-YEAR_WEEKS, WEEKS_AHEAD - 1))
               .groupBy("division", "item_group", "period")
               .agg(F.greatest(F.lit(0), F.sum(F.when(since < 0, F.col("units")).otherwise(0))).alias("year"),
                    F.greatest(F.lit(0), F.sum(F.when(since.between(-QUARTER_WEEKS, -1), F.col("units")).otherwise(0))).alias("quarter"),
                    F.count_if(since < 0).alias("weeks_sold"), *ahead)
               .filter("weeks_sold > 0"))

    # In units of 1/52: what the quarter's average adds to the year's, and what the sales did.
    exact = "decimal(19,0)"
    shift = (F.col("quarter") * (YEAR_WEEKS // QUARTER_WEEKS) - F.col("year")).cast(exact)
    miss = (sum(F.col(f"week_{n}") for n in range(WEEKS_AHEAD)) * YEAR_WEEKS - F.col("year") * WEEKS_AHEAD).cast(exact)
    lean = (periods.filter("period > 0").groupBy("division")
            .agg(F.sum(shift * miss).cast("double").alias("_with"), F.sum(shift * shift * WEEKS_AHEAD).cast("double").alias("_of"))
            .select("division", F.when(F.col("_of") > 0, F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.col("_with") / F.col("_of"))))
                    .otherwise(0.0).alias("lean")))

    expected = (F.col("year") + F.coalesce("lean", F.lit(0.0)) * shift.cast("double")) / YEAR_WEEKS
    weeks = F.explode(F.array(*[F.struct(F.date_add(start, 7 * n).alias("week"), F.col(f"week_{n}").cast("bigint").alias("actual"))
                                for n in range(WEEKS_AHEAD)]))
    return (periods.filter("period = 0").join(lean, "division", "left")
            .select("division", "item_group", expected.alias("forecast"), weeks.alias("w"))
            .select("division", "item_group", "w.week", "forecast", "w.actual"))
