"""A training mix that draws token blocks from sources by weight.

Each source's documents form one stream of words, packed into blocks of fixed length.
Every source gets a target.  A multinomial draw by these targets says how many blocks each
output shard takes of each source; the blocks come through a pseudorandom permutation of
their numbers, so that a second pass over a source begins only once its first is complete.  Nothing depends on the clock or on task order: a rerun
gives the same mix.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.llm.running import running_start
from shelfline.session import new_stage_root, stage

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 256
# Multipliers of the permutation: two primes, of which one at least shares no factor with a block count.
PRIMES = (15_485_863, 15_485_867)
# Draws of a source are generated in runs of this length, so that a huge source is dealt out.
RUN = 4096


def targets(sources: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5,
            most: float = 2.0) -> DataFrame:
    """Add source_no, target (words) and what it takes in blocks to (source, source_size).

    Sources by code point, null last, take the weights in turn and divide ``share`` of all
    words by them.  A target stops at ``most`` times its source's size; the excess goes to the
    others by weight until none is above.  In order of size per weight, the sources that
    stop come first, and the first that doesn't fixes the words per weight for the rest.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    by_room = Window.orderBy("room", "source_no")
    before, onward = by_room.rowsBetween(Window.unboundedPreceding, -1), by_room.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    turn = F.pmod(F.col("source_no"), F.lit(len(weights))) + 1
    weighed = (sources.withColumn("source_no", F.row_number().over(by_name) - 1)
               .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn))
               .withColumn("cap", F.col("source_size") * most)
               .withColumn("room", F.col("cap") / F.col("weight")))
    level = ((F.sum("source_size").over(everything) * share - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / F.sum("weight").over(onward))
    levelled = weighed.withColumn("level", level)
    settled = F.min(F.when(F.col("level") <= F.col("room"), F.struct("room", "source_no", "level"))).over(everything)
    blocks = F.ceil(F.col("source_size") / BLOCK_WORDS)
    return (levelled.withColumn("target", F.coalesce(F.least("cap", F.col("weight") * settled["level"]), "cap"))
            .withColumn("blocks", blocks)
            .withColumn("draws", F.when(F.col("source_size") > 0,
                                        F.round(F.col("target") * blocks / F.col("source_size"))).otherwise(0).cast("long"))
            .select("source", "source_no", "source_size", "target", "blocks", "draws"))


def permuted(index: Column, count: Column, salt: Column) -> Column:
    """A pseudorandom place for ``index`` among 0 .. ``count`` - 1; different places for different ones.

    Three rounds of two steps that each map the range onto itself: multiply and add modulo the
    count, then scramble the bits of the numbers below its largest power of two.
    """
    place, bits = index, F.floor(F.log2(count.cast("double") + 0.5)).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1
    factor = F.when(count % PRIMES[0] == 0, F.lit(PRIMES[1])).otherwise(F.lit(PRIMES[0])).cast("long")
    for turn in range(3):
        place = F.pmod(place * factor + F.pmod(F.xxhash64(salt, F.lit(turn)), count), count)
        mixed = place.bitwiseXOR(F.call_function("shiftright", place, F.greatest(bits / 2, F.lit(1)).cast("int")))
        place = F.when(place <= mask, (mixed * 7_368_787).bitwiseAND(mask)).otherwise(place)
    return place


def drawn_counts(planned: DataFrame, shards: int = 64, seed: int = 17) -> DataFrame:
    """How many blocks each shard takes of each source: (source_no, shard, taken), a multinomial draw per shard.

    Each of a shard's places draws its source, with the sources' targets as chances.  Chance alone would miss the
    targets of small sources, so what a source has drawn too often is cut in all shards alike, and what it lacks is
    drawn again for shards by hash.
    """
    total = planned.agg(F.sum("draws")).first()[0] or 0
    # Sources lie one after another on a line as long as all draws; cells of it lead a draw to the few sources there.
    width = total // 1024 + 1
    lying = (planned.filter("draws > 0").withColumn("end", F.sum("draws").over(Window.orderBy("source_no")))
             .select("source_no", "end", (F.col("end") - F.col("draws")).alias("begin")))
    cells = lying.withColumn("cell", F.explode(F.expr(f"sequence(begin div {width}, (end - 1) div {width})")))
    places = planned.sparkSession.range(0, total, 1, math.isqrt(total // RUN) + 1).select(
        (F.col("id") % shards).cast("int").alias("shard"),
        F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(max(total, 1))).alias("at"))
    drawn = stage(places.withColumn("cell", F.expr(f"at div {width}")).join(F.broadcast(cells), "cell")
                  .filter("at >= begin and at < end").groupBy("source_no", "shard").agg(F.count("*").alias("n")),
                  f"{new_stage_root(planned.sparkSession)}/drawn")

    source = Window.partitionBy("source_no")
    wanted = F.broadcast(planned.select("source_no", "draws"))
    summed = (drawn.join(wanted, "source_no").withColumn("all", F.sum("n").over(source))
              .withColumn("upto", F.sum("n").over(source.orderBy("shard"))))
    kept = summed.select("source_no", "shard", F.expr(
        "if(all > draws, upto * draws div all - (upto - n) * draws div all, n)").alias("taken"))
    lacking = (planned.join(drawn.groupBy("source_no").agg(F.sum("n").alias("all")), "source_no", "left")
               .withColumn("lack", F.col("draws") - F.coalesce("all", F.lit(0))).filter("lack > 0")
               .select("source_no", F.explode(F.expr("sequence(1L, lack)")).alias("again")))
    redrawn = lacking.select("source_no", F.pmod(F.xxhash64(F.lit(seed), "source_no", "again"), F.lit(shards)).cast("int")
                             .alias("shard"), F.lit(1).cast("long").alias("taken"))
    return kept.unionByName(redrawn).groupBy("source_no", "shard").agg(F.sum("taken").alias("taken")).filter("taken > 0")


def draw(planned: DataFrame, shards: int = 64, seed: int = 17) -> DataFrame:
    """The mix: a row (shard, source_no, block, pass) for every block that an output shard takes.

    A multinomial draw says how many blocks each shard takes of each source.  The shards take them one after another
    from the source's permuted blocks, so that later shards begin its second pass.  Both the number of tasks and what
    each generates grow with the draws.
    """
    tasks = math.isqrt((planned.agg(F.sum("draws")).first()[0] or 0) // RUN) + 1
    before = Window.partitionBy("source_no").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    runs = (drawn_counts(planned, shards, seed).withColumn("first", F.coalesce(F.sum("taken").over(before), F.lit(0)))
            .join(F.broadcast(planned.select("source_no", "blocks")), "source_no")
            .withColumn("run", F.explode(F.expr(f"sequence(0L, (taken - 1) div {RUN})"))))
    slots = runs.repartition(tasks, "source_no", "shard", "run").select(
        "source_no", "blocks", "shard",
        F.explode(F.expr(f"sequence(first + run * {RUN}, first + least(taken, (run + 1) * {RUN}) - 1)")).alias("slot"))
    salt = F.xxhash64(F.lit(seed), F.col("source_no"), F.expr("slot div blocks"))
    return slots.select("shard", "source_no", permuted(F.expr("slot % blocks"), F.col("blocks"), salt).alias("block"),
                        F.expr("slot div blocks").cast("int").alias("pass"))


def mix(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
        shards: int = 64, seed: int = 17) -> DataFrame:
    """What the mix takes of each document: doc_id, size, source_size, target and taken, in words, and its shards.

    ``shards`` is the number of output shards that hold words of the document.
    A null or empty text has no words and nothing is taken of it; a null source is a source,
    the last one.  Repeated rows count as documents of their own.  Sources are expected
    to be few enough to sort in one task (one row each); documents and blocks are not.
    """
    root = new_stage_root(docs.sparkSession)
    sized = stage(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
                              .cast("long").alias("size")), f"{root}/sized")
    planned = stage(targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most),
                    f"{root}/sources")
    of_source = planned.select(F.col("source").alias("_source"), "source_no", "source_size", "target")
    known = sized.join(of_source, F.col("source").eqNullSafe(F.col("_source"))).drop("source", "_source")
    placed = stage(running_start(known, "source_no", ["doc_id", "size"], F.col("size"), "start"), f"{root}/placed")

    pieces = placed.filter("size > 0").select(
        "source_no", "start", "size",
        F.explode(F.expr(f"sequence(start div {BLOCK_WORDS}, (start + size - 1) div {BLOCK_WORDS})")).alias("block"))
    words = F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * BLOCK_WORDS) - F.greatest(
        "start", F.col("block") * BLOCK_WORDS)
    taken = (pieces.join(draw(planned, shards, seed), ["source_no", "block"]).groupBy("source_no", "start", "size")
             .agg(F.sum(words).alias("taken"), F.size(F.collect_set("shard")).alias("shards")))
    return (placed.join(taken, ["source_no", "start", "size"], "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"),
                    F.coalesce("shards", F.lit(0)).alias("shards")))


def repeat_by_mix(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
                  shards: int = 64, seed: int = 17) -> DataFrame:
    """Whole documents as often as the mix takes their words: some not at all, some more than once.

    A fraction of a document is rounded up or down by a hash of its id, in proportion; a null
    id counts as one that its text gives.  Documents without words are in no block and so in no mix.
    """
    given = F.xxhash64(F.lit("no id"), "text").cast(docs.schema["doc_id"].dataType)
    named = docs.withColumn("_doc", F.coalesce("doc_id", given))
    taken = mix(named.withColumn("doc_id", F.col("_doc")), weights, share, most, shards, seed).groupBy(F.col("doc_id").alias("_id")).agg(
        (F.sum("taken") / F.greatest(F.sum("size"), F.lit(1))).alias("_share"))
    chance = F.pmod(F.xxhash64(F.lit(seed), "_id"), F.lit(1_000_003)) / 1_000_003
    times = taken.select("_id", F.floor(F.col("_share") + chance).cast("int").alias("_times")).filter("_times > 0")
    return (named.join(times, F.col("_doc") == F.col("_id"))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_times")))).select(*docs.columns))
