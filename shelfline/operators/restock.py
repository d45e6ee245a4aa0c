"""Restock allocation: which cases to ship to which store, and why.

The rules, per store, visit buckets with free space (most free first) and,
inside a bucket, its items from the emptiest:

* case_qty at or above the item threshold: nothing ships, the bucket stops;
* not approved / not in stock: ship a substitute of the same type and style
  if the pool has one, then go on;
* store on hold: nothing ships, the bucket stops;
* otherwise the item ships one case.

A bucket with no items gets the division's initial pick, repeated up to the
limits; a bucket with one item gets nothing.  Visits stop when the bucket
has shipped ``max_time_replenish`` cases, its free space would fall below the
threshold, or the store's room is used up.

Because warehouse stock is never drawn down, a row's outcome does not depend
on earlier shipments.  So every candidate row is classified first, and the
limits become running counts over windows partitioned by (division, store) -
no loop, no state, and stores are independent, so the work spreads over all
executors.  A store has a bounded number of buckets and item groups, which
bounds the window partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET = ("division", "store", "display_size", "slot")

REASONS = ("restocked", "substituted", "initial_order", "not_approved", "out_of_stock",
           "no_substitute", "above_threshold", "store_hold", "no_space", "single_item",
           "no_initial_item")


def group_profile(catalog: DataFrame) -> DataFrame:
    """type and style of each item group (its smallest code's)."""
    first = F.min(F.struct("code", "type", "style"))
    return (catalog.groupBy("item_group").agg(first.alias("_f"))
            .select("item_group", F.col("_f.type").alias("type"), F.col("_f.style").alias("style")))


def bucket_items(stock_low: DataFrame, buckets: DataFrame) -> DataFrame:
    """Items of each open bucket: low-return rows of its display size and season."""
    b = buckets.filter(F.col("is_open")).select(*BUCKET, "season", "rank", "free", "threshold")
    rows = stock_low.withColumn("slot", F.when(F.col("season") == "AY", "AY").otherwise("SN"))
    return (rows.join(b.withColumnRenamed("season", "_bseason"), list(BUCKET), "inner")
            .filter(F.col("season") == F.col("_bseason")).drop("_bseason"))


def substitutes(needing: DataFrame, pool: DataFrame, items: DataFrame) -> DataFrame:
    """Best-stocked pool group of the same type and style, not among the bucket's items.

    ``needing`` has the bucket key, season, item_group, type and style.
    Only the best code of each pool group is joined, so an item meets as many
    rows as there are groups of its type and style, however many codes they have.
    """
    kind = ("division", "display_size", "season", "type", "style")
    best = F.min(F.struct((-F.col("cases")).alias("less"), "code"))
    groups = pool.groupBy(*kind, F.col("item_group").alias("sub_group")).agg(best.alias("_best"))
    joined = needing.join(groups, list(kind), "inner")
    in_bucket = items.select(*BUCKET, F.col("item_group").alias("sub_group"))
    free = joined.join(in_bucket, list(BUCKET) + ["sub_group"], "left_anti")
    return (free.groupBy(*BUCKET, "item_group")
            .agg(F.min(F.struct("_best", "sub_group")).getField("sub_group").alias("sub_group")))


def candidate_rows(buckets: DataFrame, items: DataFrame, eligibility: DataFrame,
                   pool: DataFrame, initial: DataFrame, catalog: DataFrame,
                   holds: DataFrame, settings: DataFrame) -> DataFrame:
    """Every row the rules could visit, classified; limits are applied afterwards.

    Columns: bucket key, rank, seq (order inside the bucket), item_group,
    ship_group (what ships, NULL if nothing), kind, reasons (array),
    ships, stop, case_qty, free, threshold.
    """
    conf = F.broadcast(settings.select(
        "division", F.col("case_qty_replenishment_threshold").alias("_item_limit")))
    held = holds.select("division", "store", F.lit(True).alias("_held"))
    n_items = items.groupBy(*BUCKET).agg(F.count(F.lit(1)).alias("_n"))
    open_b = (buckets.filter(F.col("is_open"))
              .join(n_items, list(BUCKET), "left")
              .withColumn("_n", F.coalesce("_n", F.lit(0)))
              .join(held, ["division", "store"], "left")
              .withColumn("_held", F.coalesce("_held", F.lit(False))))

    # Buckets with two or more items: one row per item.
    prof = group_profile(catalog)
    elig = eligibility.select("division", "item_group", "approved", "in_stock")
    multi = (items.join(n_items.filter(F.col("_n") >= 2), list(BUCKET), "left_semi")
             .join(elig, ["division", "item_group"], "left")
             .join(prof, "item_group", "left")
             .join(held, ["division", "store"], "left")
             .join(conf, "division", "left")
             .withColumn("_held", F.coalesce("_held", F.lit(False)))
             .withColumn("approved", F.coalesce("approved", F.lit(False)))
             .withColumn("in_stock", F.coalesce("in_stock", F.lit(False))))
    needing = (multi.filter((F.col("case_qty") < F.col("_item_limit"))
                            & (~F.col("approved") | ~F.col("in_stock")))
               .select(*BUCKET, "season", "item_group", "type", "style"))
    subs = substitutes(needing, pool, items)
    multi = multi.join(subs, list(BUCKET) + ["item_group"], "left")
    above = F.col("case_qty") >= F.col("_item_limit")
    failing = ~F.col("approved") | ~F.col("in_stock")
    first_reason = F.when(~F.col("approved"), F.lit("not_approved")).otherwise(F.lit("out_of_stock"))
    has_sub = F.col("sub_group").isNotNull()
    reasons = (F.when(above, F.array(F.lit("above_threshold")))
               .when(failing & has_sub & F.col("_held"), F.array(F.lit("store_hold")))
               .when(failing & has_sub, F.array(first_reason, F.lit("substituted")))
               .when(failing, F.array(first_reason, F.lit("no_substitute")))
               .when(F.col("_held"), F.array(F.lit("store_hold")))
               .otherwise(F.array(F.lit("restocked"))))
    ships = ~above & ~F.col("_held") & (~failing | has_sub)
    stop = above | (F.col("_held") & (~failing | has_sub))
    ship_group = F.when(ships, F.when(failing, F.col("sub_group")).otherwise(F.col("item_group")))
    kind = F.when(ships, F.when(failing, F.lit("substitute")).otherwise(F.lit("restock")))
    seq_w = Window.partitionBy(*BUCKET).orderBy("case_qty", "item_group")
    multi_rows = multi.select(
        *BUCKET, "season", "rank", "free", "threshold",
        F.row_number().over(seq_w).alias("seq"), "item_group",
        ship_group.alias("ship_group"), kind.alias("kind"), reasons.alias("reasons"),
        ships.alias("ships"), stop.alias("stop"),
        F.when(ships & ~failing, F.col("case_qty")).otherwise(F.lit(0)).cast("decimal(18,2)").alias("case_qty"))

    # Buckets with no items: the division's initial pick, repeated up to the limits.
    picks = initial.select("division", "display_size", "season", F.col("item_group").alias("_pick"))
    empty = (open_b.filter(F.col("_n") == 0)
             .join(picks, ["division", "display_size", "season"], "left")
             .join(F.broadcast(settings.select("division", "max_time_replenish")), "division", "left"))
    cap = bucket_cap(F.col("max_time_replenish"), F.col("free"), F.col("threshold"))
    copies = F.when(F.col("_pick").isNotNull() & ~F.col("_held"),
                    F.sequence(F.lit(1), F.greatest(cap, F.lit(1)))).otherwise(F.array(F.lit(1)))
    empty_rows = (empty.withColumn("seq", F.explode(copies))
                  .select(*BUCKET, "season", "rank", "free", "threshold", "seq",
                          F.lit(None).cast("string").alias("item_group"),
                          F.when(F.col("_pick").isNotNull() & ~F.col("_held"), F.col("_pick")).alias("ship_group"),
                          F.when(F.col("_pick").isNotNull() & ~F.col("_held"), F.lit("initial")).alias("kind"),
                          F.when(F.col("_pick").isNull(), F.array(F.lit("no_initial_item")))
                          .when(F.col("_held"), F.array(F.lit("store_hold")))
                          .otherwise(F.array(F.lit("initial_order"))).alias("reasons"),
                          (F.col("_pick").isNotNull() & ~F.col("_held")).alias("ships"),
                          (F.col("_pick").isNotNull() & F.col("_held")).alias("stop"),
                          F.lit(0).cast("decimal(18,2)").alias("case_qty")))

    # Buckets with one item, and buckets below their threshold: a reason only.
    single = (open_b.filter(F.col("_n") == 1)
              .join(items.select(*BUCKET, "item_group"), list(BUCKET), "inner"))
    single_rows = _reason_rows(single, "single_item", F.col("item_group"))
    closed = buckets.filter(~F.col("is_open"))
    closed_rows = _reason_rows(closed, "no_space", F.lit(None).cast("string"))
    return (multi_rows.unionByName(empty_rows).unionByName(single_rows)
            .unionByName(closed_rows))


def _reason_rows(df: DataFrame, reason: str, item: F.Column) -> DataFrame:
    return df.select(*BUCKET, "season", "rank", "free", "threshold", F.lit(1).alias("seq"),
                     item.alias("item_group"), F.lit(None).cast("string").alias("ship_group"),
                     F.lit(None).cast("string").alias("kind"), F.array(F.lit(reason)).alias("reasons"),
                     F.lit(False).alias("ships"), F.lit(False).alias("stop"),
                     F.lit(0).cast("decimal(18,2)").alias("case_qty"))


def bucket_cap(max_per_bucket: F.Column, free: F.Column, threshold: F.Column) -> F.Column:
    """Shipments a bucket can take: least(max, floor(free - threshold) + 1), at least 0."""
    return F.greatest(F.least(max_per_bucket.cast("bigint"),
                              F.floor(free - threshold).cast("bigint") + 1), F.lit(0))


def allocate(rows: DataFrame, room: DataFrame, settings: DataFrame) -> DataFrame:
    """Apply the bucket and store limits to classified rows; keep the visited ones.

    A row is visited when no earlier row of its bucket stopped it, its bucket
    has shipped fewer than its cap, and - among rows passing both - its store
    has shipped fewer cases than its room (room 0.01 still takes one case).
    """
    conf = F.broadcast(settings.select("division", "max_time_replenish"))
    rows = rows.join(conf, "division", "left")
    in_bucket = (Window.partitionBy(*BUCKET).orderBy("seq")
                 .rowsBetween(Window.unboundedPreceding, -1))
    rows = (rows
            .withColumn("_stopped", F.coalesce(F.max(F.col("stop").cast("int")).over(in_bucket), F.lit(0)))
            .withColumn("_shipped", F.coalesce(F.sum(F.col("ships").cast("int")).over(in_bucket), F.lit(0)))
            .withColumn("_cap", bucket_cap(F.col("max_time_replenish"), F.col("free"), F.col("threshold"))))
    no_limit = F.array(F.lit("no_space"), F.lit("single_item"), F.lit("no_initial_item"))
    bucket_ok = (F.arrays_overlap(F.col("reasons"), no_limit)
                 | ((F.col("_stopped") == 0) & (F.col("_shipped") < F.col("_cap"))))
    passing = rows.filter(bucket_ok)
    room_ = room.select("division", "store", F.col("room").alias("_room"))
    in_store = (Window.partitionBy("division", "store").orderBy("rank", "seq")
                .rowsBetween(Window.unboundedPreceding, -1))
    passing = (passing.join(room_, ["division", "store"], "left")
               .withColumn("_room", F.coalesce("_room", F.lit(0)))
               .withColumn("_store_shipped",
                           F.coalesce(F.sum(F.col("ships").cast("int")).over(in_store), F.lit(0))))
    store_ok = (F.arrays_overlap(F.col("reasons"), no_limit)
                | (F.col("_store_shipped") < F.col("_room")))
    return passing.filter(store_ok).drop("_stopped", "_shipped", "_cap", "_room", "_store_shipped",
                                          "max_time_replenish")


def restock_orders(visited: DataFrame, roster: DataFrame) -> DataFrame:
    """One-case order lines, numbered per store in visiting order."""
    names = roster.select("division", "store", "initial")
    w = Window.partitionBy("division", "store").orderBy("rank", "seq")
    return (visited.filter(F.col("ships"))
            .join(names, ["division", "store"], "left")
            .withColumn("line", F.row_number().over(w))
            .select("division", "store",
                    F.concat(F.coalesce("initial", F.lit("")), F.col("store").cast("string")).alias("store_name"),
                    F.col("line").cast("int"), "display_size", "slot", "season",
                    F.col("ship_group").alias("item_group"), "kind", "case_qty",
                    F.lit(1).cast("int").alias("cases")))


def restock_reasons(visited: DataFrame) -> DataFrame:
    """Decision log: one row per reason of every visited bucket and item."""
    return (visited.select(*BUCKET, "season", "rank", "seq", "item_group", "ship_group",
                           F.posexplode("reasons").alias("step", "reason"))
            .select(*BUCKET, "season", F.col("rank").cast("int"), F.col("seq").cast("int"),
                    F.col("step").cast("int"), "item_group", "reason",
                    F.when(F.col("reason").isin("substituted", "restocked", "initial_order"),
                           F.col("ship_group")).alias("shipped_group")))


def on_hand_after_restock(stock_low: DataFrame, orders: DataFrame) -> DataFrame:
    """Low-return stock plus one case per order line of the item itself."""
    own = (orders.filter(F.col("kind") == "restock")
           .groupBy("division", "store", F.col("item_group"))
           .agg(F.sum("cases").alias("ordered_cases")))
    return (stock_low.join(own, ["division", "store", "item_group"], "left")
            .withColumn("ordered_cases", F.coalesce("ordered_cases", F.lit(0)).cast("bigint"))
            .withColumn("case_qty_after", (F.col("case_qty") + F.col("ordered_cases")).cast("decimal(18,2)")))


def pick_matrix(orders: DataFrame) -> DataFrame:
    """Cases by store and item group with store, item and division totals (long form).

    ``store`` NULL marks an item total, ``item_group`` NULL a store total,
    both NULL the division total.
    """
    return (orders.groupingSets(
        [["division", "store", "store_name", "item_group"], ["division", "store", "store_name"],
         ["division", "item_group"], ["division"]],
        "division", "store", "store_name", "item_group")
        .agg(F.sum("cases").cast("bigint").alias("cases")))


def pick_matrix_wide(orders: DataFrame, division: str, item_groups: list[str]) -> DataFrame:
    """One division's pick sheet: a row per store, a column per item group, with a total.

    ``item_groups`` lists the columns (a pivot needs its values named up
    front; they are bounded by the catalog).  Rows are sorted descending on
    the item columns, then by store.
    """
    rows = (orders.filter(F.col("division") == division)
            .groupBy("store", "store_name").pivot("item_group", item_groups)
            .agg(F.sum("cases").cast("bigint")).na.fill(0, subset=item_groups))
    total = sum((F.col(f"`{g}`") for g in item_groups), F.lit(0)).cast("bigint")
    order = [F.col(f"`{g}`").desc() for g in item_groups] + [F.col("store")]
    return rows.withColumn("total", total).orderBy(*order)
