"""Long texts go to Python a few at a time."""

import pandas as pd
from pyspark.sql import functions as F

from shelfline.llm import collocations, toxicity
from shelfline.session import BATCH_SETTING


def test_scoring_bounds_the_batches_by_size(spark):
    before = spark.conf.get(BATCH_SETTING, None)
    spark.conf.unset(BATCH_SETTING)
    docs = spark.range(0, 12, 1, 1).select(F.col("id").alias("doc_id"), F.expr("repeat('x ', 500000)").alias("text"))
    labels = spark.createDataFrame([(3, 0)], "doc_id long, toxic long")
    try:
        assert toxicity.drop_toxic(docs, labels).count() == 12
        sizes = docs.mapInPandas(lambda batches: (pd.DataFrame({"rows": [len(b)]}) for b in batches), "rows long").collect()
        assert sum(s.rows for s in sizes) == 12 and max(s.rows for s in sizes) <= 5
    finally:
        spark.conf.unset(BATCH_SETTING) if before is None else spark.conf.set(BATCH_SETTING, before)


def test_collocations_bound_the_batches_by_size(spark):
    before = spark.conf.get(BATCH_SETTING, None)
    spark.conf.unset(BATCH_SETTING)
    docs = spark.range(0, 12, 1, 1).select(F.lit("en").alias("lang"), F.expr("repeat('x ', 500000)").alias("text"))
    try:
        found = collocations.collocations(docs).collect()
        assert [(r.phrase, r.a, r.n) for r in found] == [("x x x x", 12 * 499_997, 6_000_000)]
        sizes = docs.mapInPandas(lambda batches: (pd.DataFrame({"rows": [len(b)]}) for b in batches), "rows long").collect()
        assert sum(s.rows for s in sizes) == 12 and max(s.rows for s in sizes) <= 5
    finally:
        spark.conf.unset(BATCH_SETTING) if before is None else spark.conf.set(BATCH_SETTING, before)


def test_suffixes_are_held_for_a_few_texts_at_a_time():
    batch = pd.DataFrame({"lang": "en", "text": [b"x " * 500_000] * 12})
    words = [len(stream) for _, _, stream in collocations.streams(iter([batch]))]
    assert sum(words) == 12 * 500_001 and max(words) <= 5 * 500_001
