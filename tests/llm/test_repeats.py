"""Removal of recurring passages against a lookup of every passage."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from shelfline.llm import repeats


def without_repeats(rows: list[tuple], size: int = 35) -> Counter:
    """(doc_id, n_words, n_removed, text) of each row."""
    texts = [(doc, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for doc, text in rows]
    n = Counter(tuple(words[i:i + size]) for _, words in texts for i in range(len(words) - size + 1))
    out = Counter()
    for doc, words in texts:
        gone = set()
        for i in range(len(words) - size + 1):
            if n[tuple(words[i:i + size])] > 1:
                gone.update(range(i, i + size))
        out[doc, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)] += 1
    return out


def test_equals_a_lookup_of_every_passage(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "text")
    got = Counter(tuple(r) for r in repeats.remove_repeats(docs).collect())
    assert got == without_repeats([tuple(r) for r in docs.collect()]) and sum(n for _, _, n, _ in got) > 0


@pytest.mark.parametrize("automaton_words", [1_000_000, 50])
def test_shared_passages_of_all_lengths(spark, monkeypatch, automaton_words):
    monkeypatch.setattr(repeats, "SHARD_BYTES", 4000)
    monkeypatch.setattr(repeats, "AUTOMATON_WORDS", automaton_words)
    draw = random.Random(3)
    source = [f"w{draw.randint(0, 400)}" for _ in range(300)]
    rows = [(None, None), (2**60 + 1, ""), (2, "\x0b \t"), (3, "again " * 90), (4, " ".join(source)), (4, " ".join(source)), (4, "\n".join(source[1:]))]
    for doc in range(5, 60):
        start, length = draw.randint(0, 200), draw.choice([33, 34, 35, 36, 70])
        own = [f"é{doc}-{i}" for i in range(draw.randint(0, 50))]
        rows.append((doc, " ".join(own + source[start:start + length] + own[::-1])))
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, n int, shard int")
    assert Counter(tuple(r) for r in repeats.remove_repeats(docs).collect()) == without_repeats(rows)


def test_passages_lie_within_one_document(spark):
    passage = [f"w{i}" for i in range(35)]
    rows = [(1, " ".join(passage)), (2, " ".join(passage + ["end"])), (3, " ".join(["a"] * 30 + passage[:20])), (4, " ".join(passage[20:] + ["b"] * 30))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert Counter(tuple(r) for r in repeats.remove_repeats(docs).collect()) == without_repeats(rows)


def test_no_rows(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
