"""From raw documents to training shards.

Stages run in order; each reads what the one before it wrote, so that a lost executor or a
restart costs one stage at most.  All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfline.llm import decontamination, mixing, near_duplicates, sharding, toxicity
from shelfline.session import new_stage_root, stage
from shelfline.sources.tables import Tables


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity grammar doesn't reject."""
    return toxicity.drop_toxic(docs, Tables(spark, folder).table("labels"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.keep_one(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of benchmark items."""
    return decontamination.drop_contaminated(docs, Tables(spark, folder).table("benchmark"))


def mixed_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.repeat_by_mix(docs)


def in_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The shard of each document and its slot in it."""
    return sharding.shard(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmark),
    ("source mix", mixed_by_source),
    ("shards", in_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    root = new_stage_root(spark)
    docs = Tables(spark, folder).table("documents")
    for number, (_, apply) in enumerate(STAGES[:-1]):
        docs = stage(apply(spark, docs, folder), f"{root}/{number}")
    return STAGES[-1][1](spark, docs, folder)
