"""The corpus operators over a folder of tables (``<folder>/<table>.parquet``)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm import (
    collocations as phrases, credentials, decontamination, mixing, near_duplicates as near, nearest, repeats, sharding,
    token_counts as tokens, toxicity, urls,
)
from shelfline.sources.tables import Tables

TOKENIZER = "word_bpe_49k.json"


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes, equal texts together."""
    placed = sharding.shard(Tables(spark, folder).table("documents"), shards=40)
    return placed.selectExpr("doc_id", "size", "text_crc32", "'bytes' as law", "shard", "slot", "cast(null as int) as grown_shard")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the training mix takes of each document."""
    return mixing.mix(Tables(spark, folder).table("documents"))


def leaked_credentials(spark: SparkSession, folder: str) -> DataFrame:
    """Secret-looking spans of each document, copied examples told from live ones."""
    found = credentials.scan(Tables(spark, folder).table("documents"))
    return found.selectExpr("doc_id", "n_assign", "n_access", "n_hex", "sha2(base_spans, 256) as base_sha256", "spans",
                            "n_copied", "n_live", "most_repositories")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return nearest.nearest(Tables(spark, folder).table("embeddings"))


def token_counts(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of each document; the folder of tokenizer files defaults to TOKENIZER_DIR."""
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    return tokens.count_tokens(Tables(spark, folder).table("documents"), file)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, by rule or by what the trees learned."""
    return urls.judge(Tables(spark, folder).table("pages"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie inside passages of benchmark items."""
    tables = Tables(spark, folder)
    return decontamination.report(tables.table("documents"), tables.table("benchmark"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near.near_duplicates(Tables(spark, folder).table("documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic each document is, learned from the labelled ones that aren't held out."""
    tables = Tables(spark, folder)
    return toxicity.score(tables.table("documents"), tables.table("labels"))


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 best phrases of each language."""
    return phrases.collocations(Tables(spark, folder).table("documents"))


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the passages that occur more than once."""
    kept = repeats.remove_repeats(Tables(spark, folder).table("documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
