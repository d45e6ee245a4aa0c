"""The collocations against a count of every phrase, one at a time."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from shelfline.llm import collocations
from tests.llm.plain import lower


def best_phrases(rows, most: int, least: int) -> set[tuple]:
    """(lang, rank, phrase, a, l, r, n, score) from rows of (lang, text)."""
    f, n = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            f.update((lang, *words[i:i + size]) for size in range(1, 5) for i in range(len(words) - size + 1))
    frequent = {p: a for p, a in f.items() if len(p) > 2 and a >= least}
    inside = {(p[0], *p[i:j]) for p, a in frequent.items() for i in range(1, len(p)) for j in range(i + 2, len(p) + 1)
              if j - i < len(p) - 1 and 100 * a >= 80 * f[(p[0], *p[i:j])]}
    out = set()
    for lang in n:
        scored = []
        for p, a in frequent.items():
            if p[0] == lang and p not in inside:
                cuts = [(2_000_000 * a // (f[p[:k]] + f[(lang, *p[k:])]), k, f[p[:k]], f[(lang, *p[k:])]) for k in range(2, len(p))]
                score, _, left, right = min(cuts)
                scored.append((-score, -a, " ".join(p[1:]), left, right))
        scored.sort(key=lambda s: (s[0], s[1], s[2].encode()))
        out |= {(lang, rank, phrase, -a, left, right, n[lang], -score)
                for rank, (score, a, phrase, left, right) in enumerate(scored[:most], 1)}
    return out


def test_equals_a_plain_count(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("lang", "text")
    got = {tuple(r) for r in collocations.collocations(docs).collect()}
    assert got == best_phrases([tuple(r) for r in docs.collect()], 2000, 30)


def test_odd_rows_ties_and_pieces(spark):
    rows = ([("en", "Red  fox\truns. red fox")] * 3 + [(None, "a b c d e\x0ba b\r\nc d")] * 4 + [("en", None), ("en", ""), ("fr", " , ; ")]
            + [("en", "red fox " * 5000)] + [("de", "É a É é")] * 3)
    docs = spark.createDataFrame([(*r, 1, True) for r in rows], "lang string, text string, n int, whole boolean")
    got = {tuple(r) for r in collocations.collocations(docs, most=5, least=3).collect()}
    assert got == best_phrases(rows, 5, 3)
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_a_heavy_pair_is_counted_over_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(collocations, "SUFFIXES_IN_TASK", 4)
    rows = [("en", f"the same {end} x{end % 3}") for end in [*range(40), *range(20)]]
    docs = spark.createDataFrame(rows, "lang string, text string")
    assert {tuple(r) for r in collocations.collocations(docs, least=2).collect()} == best_phrases(rows, 2000, 2)


@pytest.mark.parametrize("least", [1, 3, 10])
def test_partitions_hold_every_frequent_prefix(least):
    words = np.random.default_rng(7).integers(1, 4, (300, 4))
    words[::5, 2:] = 0
    n = np.arange(300) % 4 + 1
    expected = Counter()
    for row, count in zip(words, n):
        for size in range(2, 1 + np.count_nonzero(row)):
            expected[tuple(row[:size])] += int(count)
    found = {tuple(words[at, :size]): count for at, size, count in collocations.equal_partitions(words, n, least, np.ones(300, bool))}
    assert found == {phrase: count for phrase, count in expected.items() if count >= least}
