"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from shelfline.llm import spelling
from tests.llm.plain import lower


def edits(word: str, letters: str) -> set[str]:
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return ({a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters}
            | {a + c + b[1:] for a, b in cuts if b for c in letters}) - {word}


def variants(n: dict[str, int]) -> set[tuple]:
    letters, form, near = "".join(sorted({c for word in n for c in word})), {}, {}
    for word in n:
        near[word] = edits(word, letters) & n.keys()
        best = min(near[word], key=lambda w: (-n[w], w), default=None)
        if best and n[best] >= 5 * n[word]:
            form[word] = best
    def root(word):
        return root(form[word]) if word in form else word
    return {(word, form.get(word), root(word), n[word], len(near[word]), n[form[word]] if word in form else None) for word in n}


def runs(text: str | None) -> list[str]:
    return re.findall("[A-Za-zÀ-ÿ]+", lower(text))


def common(words) -> dict[str, int]:
    return {word: count for word, count in Counter(words).items() if len(word) >= 6 and count >= 5}


def test_equals_a_comparison_of_all_words(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "text")
    got = spelling.variants_in(spelling.runs(docs)).collect()
    expected = variants(common(word for r in docs.collect() for word in runs(r.text)))
    assert len(got) > 1000 and {tuple(r) for r in got} == expected


@pytest.mark.parametrize("tile", [4096, 7])
def test_words_that_share_a_half_are_all_compared(spark, monkeypatch, tile):
    monkeypatch.setattr(spelling, "TILE", tile)
    draw = random.Random(5)
    words = {"".join(draw.choices("aé", k=draw.randint(6, 9))) + end for end in ("", "zzzzzz", "zzzzzzz") for _ in range(150)}
    n = {word: draw.choice([5, 6, 30, 200, 5000]) for word in sorted(words)}
    got = spelling.spelling_variants(spark.createDataFrame([*n.items()], "word string, n long")).collect()
    assert {tuple(r) for r in got} == variants(n)


def test_odd_rows(spark):
    rows = [(None, "Ünlucky UNLUCKY unlucky"), (1, None), (2, ""), (3, "unluckyy " * 50), (3, "unlucky×÷ " * 9), (4, "unluckz " * 6)] * 5
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, n int, word string")
    assert {tuple(r) for r in spelling.variants_in(spelling.runs(docs)).collect()} == variants(common(word for _, text in rows for word in runs(text)))
    assert spelling.variants_in(spelling.runs(docs.limit(0))).count() == 0


def test_very_long_words(spark):
    long = "ab" * 20_000
    n = {long: 9, long + "c": 100, "x" + long: 5, "abc" * 100: 7, "abc" * 99 + "ab": 50}
    got = spelling.spelling_variants(spark.createDataFrame([*n.items()], "word string, n long")).select("n", "n_near", "form_n")
    assert sorted(map(tuple, got.collect())) == [(5, 1, None), (7, 1, 50), (9, 2, 100), (50, 1, None), (100, 1, None)]
