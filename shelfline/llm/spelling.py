"""Spelling variants: words that differ by one letter, and the common form each one stands for.

Two words are one edit apart if what they share at the start and at the end together reaches the length
of the longer one less one.  Then one of these two shared parts is at least half of that, so words are dealt
out by their first and by their last half.  Words that agree there lie side by side as rows of a
padded matrix of code points, and whole blocks of rows are compared at once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.session import new_stage_root, stage

RUN = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEAST_LETTERS, LEAST_COUNT = 6, 5
# How many times as common a near word must be to count as the right form.
TIMES = 5
# Rows compared with each other at once; a half that more words share is dealt out in several tiles.
TILE = 4096
ROWS_IN_TASK = 200_000


def runs(docs: DataFrame) -> DataFrame:
    """Doc_id and word of every run of letters in the whole texts; A-Z in lower case.

    Letters are A-Z, a-z and the accented ones of Latin-1.  Null and empty texts have no words; repeated rows count each.
    """
    return docs.select("doc_id", F.explode(F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(RUN), F.lit(0))).alias("word"))


def count_words(words: DataFrame, least_letters: int = LEAST_LETTERS, least: int = LEAST_COUNT) -> DataFrame:
    """Word and n of the words that are long and common enough."""
    return (words.filter(F.char_length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n"))
            .filter(F.col("n") >= least))


def code_points(words: list[str], width: int) -> np.ndarray:
    """A row of code points per word, padded with 0 to ``width``."""
    padded = "".join(word.ljust(width, "\0") for word in words)
    return np.frombuffer(padded.encode("utf-32-le"), np.uint32).reshape(len(words), width)


def common_start(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many of its first columns each row of ``a`` shares with each row of ``b``."""
    going, shared = np.ones((len(a), len(b)), bool), np.zeros((len(a), len(b)), np.min_scalar_type(a.shape[1]))
    for column in range(a.shape[1]):
        going &= a[:, column, None] == b[None, :, column]
        if not going.any():
            break
        shared += going
    return shared


def single_edits(words: list[str], tiles: np.ndarray, longer: int, rows: int = 512) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pairs of rows (first, second) of one tile that are one edit apart, and how many letters they share at the start.

    The words have ``longer`` letters or one less, and one word of a pair has ``longer``.  ``tiles`` numbers the tile of
    each word in ascending order; words of a tile are distinct.
    """
    forwards, backwards = code_points(words, longer), code_points([word[::-1] for word in words], longer)
    length = np.array([len(word) for word in words])
    after = np.searchsorted(tiles, tiles, "right")  # where the tile of each row ends
    for top in range(0, len(words), rows):
        bottom = min(top + rows, len(words))
        for left in range(top, after[bottom - 1], TILE):
            right = min(left + TILE, after[bottom - 1])
            shorter = np.minimum(length[top:bottom, None], length[None, left:right])  # padding isn't shared
            start = np.minimum(common_start(forwards[top:bottom], forwards[left:right]), shorter)
            end = np.minimum(common_start(backwards[top:bottom], backwards[left:right]), shorter)
            near = (start + end >= longer - 1) & (tiles[top:bottom, None] == tiles[None, left:right])
            a, b = np.nonzero(near)
            wanted = (b + left > a + top) & (np.maximum(length[a + top], length[b + left]) == longer)  # each pair once
            yield a[wanted] + top, b[wanted] + left, start[a[wanted], b[wanted]]


def _compare(rows: pd.DataFrame) -> pd.DataFrame:
    """Near words of each word within its tiles: their number and the most common one."""
    tile = ["longer", "at_start", "half", "low", "high"]
    rows = rows.sort_values(tile, kind="stable", ignore_index=True)
    rows["tile"] = rows.groupby(tile, sort=False).ngroup()
    near = []
    for longer, own in rows.groupby("longer"):
        words, n, block = own["word"].to_numpy(object), own["n"].to_numpy(), own["block"].to_numpy()
        between, at_start = (own["low"] < own["high"]).to_numpy(), own["at_start"].to_numpy(bool)
        for a, b, shared in single_edits(words.tolist(), own["tile"].to_numpy(), longer):
            # Rows of one block meet in a tile of their own; words that share their first half, too, meet there.
            wanted = (~between[a] | (block[a] != block[b])) & (at_start[a] | (shared < longer // 2))
            one, other = np.concatenate([a[wanted], b[wanted]]), np.concatenate([b[wanted], a[wanted]])
            near.append(pd.DataFrame({"word": words[one], "form": words[other], "form_n": n[other]}))
    found = pd.concat(near)
    best = found.sort_values(["form_n", "form"], ascending=[False, True], kind="stable").drop_duplicates("word")
    return best.merge(found.groupby("word").size().reset_index(name="n_near"), on="word")


def near_words(words: DataFrame) -> DataFrame:
    """Word, n_near, form and form_n of every word of ``words`` (word, n) that has words one edit away.

    Form is the most common of these, the smallest in code-point order among equals.
    """
    length = F.char_length("word")
    # A pair goes by the length of its longer word: each word takes part with its own length and with one more.
    sized = words.withColumn("longer", F.explode(F.array(length, length + 1)))
    size = F.floor(F.col("longer") / 2).cast("int")
    halves = F.array(F.struct(F.lit(True).alias("at_start"), F.substring("word", F.lit(1), size).alias("half")),
                     F.struct(F.lit(False).alias("at_start"), F.substring("word", length - size + 1, size).alias("half")))
    half = ["longer", "at_start", "half"]
    dealt = sized.select("word", "n", "longer", F.inline(halves))
    shared = dealt.groupBy(*half).count().filter("count > 1").withColumn("blocks", F.ceil(F.col("count") / TILE).cast("int"))
    own = F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int")
    meets = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    tiles = (dealt.join(shared, half).withColumn("block", own).withColumn("_met", meets)
             .select("word", "n", *half, "block", F.least("block", "_met").alias("low"), F.greatest("block", "_met").alias("high")))
    tasks = max(1, math.ceil(words.count() * 4 / ROWS_IN_TASK))
    task = F.pmod(F.xxhash64(*half, "low", "high"), F.lit(tasks))
    found = (tiles.withColumn("task", task).groupBy("task")
             .applyInPandas(_compare, "word string, form string, form_n long, n_near long"))
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct(-F.col("form_n"), "form")).alias("best"))
            .select("word", "n_near", F.col("best.form").alias("form"), (-F.col("best.col1")).alias("form_n")))


def follow(forms: DataFrame, root: str) -> DataFrame:
    """Word and root: the last form that each word of ``forms`` (word, form) leads to.

    Every turn doubles the steps taken, so even the longest chain ends after a few.
    """
    links, turn, moved = stage(forms.select("word", F.col("form").alias("root")), f"{root}/turn-0"), 0, 1
    while moved:
        turn += 1
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        links = stage(links.join(ahead, "root", "left").select("word", F.coalesce("_next", "root").alias("root"),
                                                               F.col("_next").isNotNull().alias("moved")), f"{root}/turn-{turn}")
        moved = links.filter("moved").count()
        links = links.drop("moved")
    return links


def spelling_variants(words: DataFrame, times: int = TIMES) -> DataFrame:
    """Word, form, root, n, n_near and form_n of every word of ``words`` (distinct words and their n).

    A word's form is the most common word one edit away, if that is ``times`` as common as the word
    itself; root is where the forms end.  Words without a form are their own root.
    """
    root = new_stage_root(words.sparkSession)
    known = stage(words.select("word", "n"), f"{root}/words")
    right = F.col("form_n") >= times * F.col("n")
    judged = stage(known.join(near_words(known), "word", "left")
                   .select("word", F.when(right, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                           F.when(right, F.col("form_n")).alias("form_n")), f"{root}/judged")
    roots = follow(judged.filter("form is not null"), root)
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def variants_in(words: DataFrame) -> DataFrame:
    """Spelling variants among ``words`` (one row per occurrence, see ``runs``) of at least 6 letters and 5 occurrences."""
    return spelling_variants(count_words(words))
