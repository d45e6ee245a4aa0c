"""Collocations: phrases whose words belong together, counted by sorting suffixes.

Every word of a piece of text starts a suffix.  Suffixes are dealt out by their leading words, and each
task sorts its pointers to them with a three-way quicksort that compares one word at a time: the suffixes
equal to the pivot go on to the next word, and their number is how often the phrase so far occurs.
Partitions that are too small to hold a frequent phrase are abandoned where they arise.

Two things keep rare phrases from being shuffled: equal suffixes of a task travel once with their number,
and bit maps of fixed size, filled from the counts of all words and pairs, tell where a suffix turns rare.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline.session import bound_batches, new_stage_root, stage

MOST_WORDS = 4
LEAST_COUNT = 30
# Bits of each map (16 MB).  With more words and pairs it lets more suffixes through; the counts stay the same.
MAP_BITS = 1 << 27
# Text whose suffixes a worker holds at once; they take many times its memory.
BYTES_AT_ONCE = 4 << 20
SUFFIXES_IN_TASK = 250_000

BREAK = b"\xff"  # between pieces; no byte of UTF-8
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz" + b"\n" * 9)


class Numbers(dict):
    """Numbers words in order of appearance."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def streams(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """Lang, words and the texts as numbers of those words, for some documents of a language at a time; 0 ends a piece."""
    for batch in batches:
        texts = [text or b"" for text in batch["text"]]
        slices = np.cumsum([len(text) for text in texts]) // BYTES_AT_ONCE
        for (lang, _), rows in batch.groupby([batch["lang"], slices]).indices.items():
            known = Numbers({BREAK: 0})
            parts = [np.fromiter(map(known.__getitem__, texts[row].translate(_LOWER).replace(b"\n", b" \xff ").split() + [BREAK]), np.int64)
                     for row in rows]
            yield lang, np.array([*known], dtype=object), np.concatenate(parts)


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for lang, words, stream in streams(batches):
        yield pd.DataFrame({"lang": lang, "phrase": words[1:], "f": np.bincount(stream, minlength=len(words))[1:]})


def bit_map(slots: DataFrame) -> np.ndarray:
    """A map of MAP_BITS bits in which those at ``slots`` (slot) are set."""
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("slot") % 32)
    words = slots.groupBy(F.expr("slot div 32").alias("word")).agg(F.bit_or(bit).alias("bits")).toPandas()
    out = np.zeros(MAP_BITS // 32, dtype=np.uint32)
    out[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64).astype(np.uint32)
    return out


def is_set(bits: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return (bits[slots // 32] >> (slots % 32).astype(np.uint32) & np.uint32(1)).astype(bool)


def _frequent_streams(batches: Iterator[pd.DataFrame], frequent: np.ndarray):
    """As ``streams``, with rare words as ends of pieces, and the hash of each word."""
    for lang, words, stream in streams(batches):
        start = zlib.crc32(lang.encode() + b" ")
        hashed = np.array([zlib.crc32(word, start) for word in words], dtype=np.uint64)
        kept = is_set(frequent, (hashed % np.uint64(MAP_BITS)).astype(np.int64))
        yield lang, words, np.where(kept[stream], stream, 0), hashed


def _pair_slots(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The place in the map of pairs of hashed words."""
    mixed = first << np.uint64(32) | second
    mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    return ((mixed ^ mixed >> np.uint64(32)) % np.uint64(MAP_BITS)).astype(np.int64)


def _count_pairs(frequent: np.ndarray):
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, words, stream, hashed in _frequent_streams(batches, frequent):
            first, second = stream[:-1], stream[1:]
            inside = (first > 0) & (second > 0)
            pairs, n = np.unique(first[inside] * len(words) + second[inside], return_counts=True)
            yield pd.DataFrame({"slot": _pair_slots(hashed[pairs // len(words)], hashed[pairs % len(words)]), "n": n})

    return count


COLUMNS = [f"w{n}" for n in range(1, MOST_WORDS + 1)]


def _suffixes(frequent: np.ndarray, joined: np.ndarray, heavy: np.ndarray, tasks: int):
    """Suffixes up to their first rare pair, equal ones counted, each with the task that sorts it.

    Two leading words choose the task.  Pairs that lead too many suffixes for one are dealt out by all words; these
    suffixes aren't ``whole``.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for lang, words, stream, hashed in _frequent_streams(batches, frequent):
            padded = np.concatenate([stream, np.zeros(MOST_WORDS, np.int64)])
            slot = _pair_slots(hashed[padded[:-1]], hashed[padded[1:]])
            goes_on = is_set(joined, slot) & (padded[:-1] > 0) & (padded[1:] > 0)
            at = np.flatnonzero(goes_on[:len(stream)])
            columns, going = {"slot": slot[at], "w1": padded[at]}, np.ones(len(at), bool)
            for step in range(1, MOST_WORDS):
                going = going & goes_on[at + step - 1]
                columns[f"w{step + 1}"] = np.where(going, padded[at + step], 0)
            equal = pd.DataFrame(columns).groupby(["slot", *COLUMNS]).size().reset_index(name="n")
            suffix = list(map(b" ".join, zip(*(words[equal[name]] for name in COLUMNS))))
            whole, task = ~is_set(heavy, equal["slot"].to_numpy()), equal["slot"].to_numpy()
            task[~whole] = [zlib.crc32(suffix[row]) for row in np.flatnonzero(~whole)]
            yield pd.DataFrame({"task": task % tasks, "lang": lang, "suffix": suffix, "whole": whole, "n": equal["n"]})

    return cut


def equal_partitions(words: np.ndarray, n: np.ndarray, least: int, whole: np.ndarray) -> list[tuple[int, int, int]]:
    """Phrases of two or more words among suffixes: (a suffix that starts with it, its words, its count).

    ``words`` has a row of word numbers per suffix, 0 after its end, and ``n`` how often the suffix occurs.
    Sorts pointers by three-way partition, a word at a time.  Partitions that count less than ``least`` are
    abandoned, unless they hold a suffix that isn't ``whole``: more of those lie in other tasks.
    """
    found, open_ = [], [(np.arange(len(words)), 0)]
    while open_:
        at, depth = open_.pop()
        if not len(at) or n[at].sum() < least and whole[at].all():
            continue
        column = words[at, depth]
        pivot = column[len(at) // 2]
        open_ += [(at[column < pivot], depth), (at[column > pivot], depth)]
        if pivot:
            same = at[column == pivot]
            count = int(n[same].sum())
            if count >= least or not whole[same].all():
                if depth:
                    found.append((int(same[0]), depth + 1, count))
                if depth + 1 < words.shape[1]:
                    open_.append((same, depth + 1))
    return found


def _sort(least: int):
    def sort(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for lang, own in rows.groupby("lang"):
            known = Numbers({BREAK: 0})
            numbers = np.fromiter(map(known.__getitem__, b" ".join(own["suffix"]).split(b" ")), np.int64).reshape(-1, MOST_WORDS)
            words = [*known]
            found += [(lang, b" ".join(words[w] for w in numbers[at, :size]), size, count) for at, size, count in
                      equal_partitions(numbers, own["n"].to_numpy(), least, own["whole"].to_numpy())]
        return pd.DataFrame(found, columns=["lang", "phrase", "words", "f"])

    return sort


def frequent_phrases(texts: DataFrame, words: DataFrame, least: int, root: str) -> DataFrame:
    """Lang, phrase (binary), words and f of all phrases of 2 to 4 words that occur ``least`` times or more."""
    hashed = F.crc32(F.concat(F.col("lang").cast("binary"), F.lit(b" "), "phrase"))
    frequent = bit_map(words.filter(F.col("f") >= least).select((hashed % MAP_BITS).alias("slot")))
    pairs = stage(texts.mapInPandas(_count_pairs(frequent), "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n"))
                  .filter(F.col("n") >= least), f"{root}/pairs")
    tasks = math.ceil((pairs.agg(F.sum("n")).first()[0] or 1) / SUFFIXES_IN_TASK)
    cut = _suffixes(frequent, bit_map(pairs), bit_map(pairs.filter(F.col("n") > SUFFIXES_IN_TASK)), tasks)
    parts = (texts.mapInPandas(cut, "task int, lang string, suffix binary, whole boolean, n int")
             .groupBy("task").applyInPandas(_sort(least), "lang string, phrase binary, words int, f long"))
    return parts.groupBy("lang", "phrase", "words").agg(F.sum("f").alias("f")).filter(F.col("f") >= least)


def collocations(docs: DataFrame, most: int = 2000, least: int = LEAST_COUNT) -> DataFrame:
    """The ``most`` best phrases of each language: lang, rank, phrase, a, l, r, n and score.

    Words are in lower case (A-Z only); punctuation and line breaks end a piece, and phrases lie within
    one.  A phrase occurs ``a`` times, the parts of its weakest cut ``l`` and ``r`` times, and all words of the
    language ``n`` times; its score is two million times a / (l + r).  A phrase that mostly occurs inside a
    longer one (80% or more) is left out.  A null language is ``und``; null and empty texts have no words;
    repeated rows count each.
    """
    bound_batches(docs.sparkSession)
    root = new_stage_root(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text"))
    words = stage(texts.mapInPandas(_count_words, "lang string, phrase binary, f long")
                  .groupBy("lang", "phrase").agg(F.sum("f").alias("f")), f"{root}/words")
    phrases = stage(frequent_phrases(texts, words, least, root).withColumn("phrase", F.col("phrase").cast("string")), f"{root}/phrases")
    counts = phrases.select("lang", "phrase", "f").unionByName(
        words.filter(F.col("f") >= least).withColumn("phrase", F.col("phrase").cast("string")))

    def part(start, length):
        return F.array_join(F.slice("split", start, length), " ")

    split = phrases.withColumnRenamed("f", "a").withColumn("split", F.split("phrase", " "))
    cuts = split.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("first"),
                       part(F.col("k") + 1, F.col("words") - F.col("k")).alias("rest"))
    scored = (cuts.join(counts.toDF("lang", "first", "l"), ["lang", "first"]).join(counts.toDF("lang", "rest", "r"), ["lang", "rest"])
              .withColumn("score", F.expr("cast(2000000 * cast(a as decimal(20, 0)) div (cast(l as decimal(20, 0)) + r) as bigint)"))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))

    inner = (split.filter("words > 2").withColumn("size", F.explode(F.sequence(F.lit(2), F.col("words") - 1)))
             .withColumn("start", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)))
             .groupBy("lang", part(F.col("start"), F.col("size")).alias("phrase")).agg(F.max("a").alias("longer")))
    apart = F.col("longer").isNull() | (F.col("longer").cast("decimal(20,0)") * 100 < F.col("a").cast("decimal(20,0)") * 80)
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    total = words.groupBy("lang").agg(F.sum("f").alias("n"))
    return (scored.join(inner, ["lang", "phrase"], "left").filter(apart).select("lang", "phrase", "a", "cut.*")
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= most)
            .join(total, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
