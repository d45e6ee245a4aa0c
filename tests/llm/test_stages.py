"""Filtering stages keep every column of the documents that they keep."""

from __future__ import annotations

from shelfline.llm import credentials, decontamination, toxicity


def test_columns_named_like_those_of_the_search_come_back(spark):
    rows = [(2**60 + 1, "one two three four five six seven eight nine ten", 77, 0.5), (None, "something else", 5, 0.25), (3, None, 1, 0.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words long, _score double").selectExpr("*", "n_words as matches", "n_words as runs")
    benchmark = docs.limit(0).selectExpr("doc_id as item_id", "text").union(spark.createDataFrame([(1, rows[0][1])], "item_id long, text string"))
    clean = decontamination.drop_contaminated(docs, benchmark)
    assert {tuple(r) for r in clean.collect()} == {(*r, r[2], r[2]) for r in rows[1:]}
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert {tuple(r) for r in toxicity.drop_toxic(docs, labels).collect()} == {(*r, r[2], r[2]) for r in rows}


def test_spans_are_listed_by_start(spark):
    # Both secrets are made up for the test.
    text = "ftp://me:Xk29dkQ2x@host.example and password=Zt81mmQ7pL"
    row = credentials.scan(spark.createDataFrame([(1, text, "a")], "doc_id long, text string, source string")).first()
    assert row.spans == "url_password:9:18,assign:36:55" and row.base_spans == "assign:36:55"
