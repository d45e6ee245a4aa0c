"""Passages that occur more than once in a corpus, removed wherever they occur.

1. Of every stretch of words as long as a passage, the shorter stretch inside it with the smallest hash is a seed.
   Equal passages have equal seeds, so only passages whose seed recurs can recur: a tenth of the words decides.
2. The passages around recurring seeds are counted by hash, which confirms those that recur.
3. Documents are dealt out in shards.  Each shard gets the places of one occurrence of every confirmed passage it holds,
   compiles them into Aho-Corasick automata over word numbers, and streams its documents through these
   to locate every occurrence.

The documents are shuffled once, and every table beside them grows in proportion to them.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import compress

import ahocorasick
import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PASSAGE_WORDS = 35
SEED_WORDS = 16
SHARD_BYTES = 8 << 20
# Words that one automaton holds; a shard with more passages compiles several.
AUTOMATON_WORDS = 500_000
REMEMBERED = 1_000_000

# Word numbers are spelled in two letters, since an automaton looks through the letters of a state one by one.
LETTERS = 128

_STEP = 0x9E3779B97F4A7C15


class WordHashes(dict):
    """64-bit hashes of words."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def over(values: np.ndarray, size: int, join: Callable[[np.ndarray, np.ndarray, int], np.ndarray]) -> np.ndarray:
    """What ``join`` makes of every ``size`` neighbours, built from halves; ``join`` also gets the length of its second part."""
    if size == 1:
        return values
    half = size // 2
    left = over(values, half, join)
    both = join(left[:len(left) - half], left[half:], half)
    return both if size % 2 == 0 else join(both[:len(both) - 1], values[size - 1:], 1)


def hash_runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of ``size`` words."""
    def join(a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
        return a * np.uint64(pow(_STEP, length, 1 << 64)) + b

    mixed = over(hashes, size, join)
    return (mixed ^ mixed >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)


class WordNumbers(dict):
    """Numbers words in order of appearance."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


class Stream:
    """The words of some texts, one after the other, as hashes."""

    def __init__(self, texts: list[bytes | None], known: WordHashes):
        split = [np.fromiter(map(known.__getitem__, (text or b"").split()), np.uint64) for text in texts]
        sizes = np.array([len(words) for words in split], dtype=np.int64)
        self.hashes = np.concatenate([*split, np.zeros(PASSAGE_WORDS, np.uint64)])
        # A passage lies within its text.
        whole = np.arange(int(sizes.sum())) + PASSAGE_WORDS <= np.repeat(np.cumsum(sizes), sizes)
        self.starts = np.flatnonzero(whole)
        self.seed_hashes = hash_runs(self.hashes, SEED_WORDS)
        smallest = over(self.seed_hashes, PASSAGE_WORDS - SEED_WORDS + 1, lambda a, b, _: np.minimum(a, b))
        self.seed_of = np.zeros(len(smallest), np.uint64)
        self.seed_of[self.starts] = smallest[self.starts]

    def seeds(self) -> np.ndarray:
        """Hashes of all places that are the seed of some passage."""
        reach = PASSAGE_WORDS - SEED_WORDS
        padded = np.concatenate([np.zeros(reach, np.uint64), self.seed_of, np.zeros(reach, np.uint64)])
        largest = over(padded, reach + 1, lambda a, b, _: np.maximum(a, b))[:len(self.seed_hashes)]
        return self.seed_hashes[:len(largest)][(largest == self.seed_hashes[:len(largest)]) & (largest > 0)]


def _find_seeds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Seeds of each shard's documents in a batch, equal ones counted."""
    known = WordHashes()
    for batch in batches:
        for shard, texts in batch.groupby("shard")["text"]:
            seeds, n = np.unique(Stream(texts.tolist(), known).seeds(), return_counts=True)
            yield pd.DataFrame({"hash": seeds.view(np.int64), "shard": shard, "n": n})


def _in_order(docs: pd.DataFrame) -> pd.DataFrame:
    """The same order in every pass; only rows that are equal could change places."""
    return docs.sort_values(["id", "text"], ignore_index=True)


def _find_passages(docs: pd.DataFrame, seeds: pd.DataFrame) -> pd.DataFrame:
    """Passages of a shard whose seed recurs: hash, place of the first occurrence in the shard, and their number there."""
    if not len(seeds) or not len(docs):
        return pd.DataFrame({"hash": [], "shard": [], "place": [], "n": []})
    stream = Stream(_in_order(docs)["text"].tolist(), WordHashes())
    starts = stream.starts[np.isin(stream.seed_of[stream.starts], seeds["hash"].to_numpy(np.int64).view(np.uint64))]
    hashes, first, n = np.unique(hash_runs(stream.hashes, PASSAGE_WORDS)[starts], return_index=True, return_counts=True)
    return pd.DataFrame({"hash": hashes.view(np.int64), "shard": docs["shard"].iloc[0], "place": starts[first], "n": n})


def merge_passages(places: np.ndarray, n: np.ndarray) -> list[tuple[int, int]]:
    """Stretches [start, end) of words to search for.

    Overlapping passages that occur only there make one stretch.  Others might occur elsewhere
    without their neighbours, so each is one of its own.
    """
    order = np.argsort(places)
    places, once = places[order], n[order] == 1
    starts = np.ones(len(places), bool)
    starts[1:] = (np.diff(places) > 1) | ~once[1:] | ~once[:-1]
    first = np.flatnonzero(starts)
    last = np.append(first[1:], len(places)) - 1
    return [*zip(places[first].tolist(), (places[last] + PASSAGE_WORDS).tolist())]


def locate(words: np.ndarray, sizes: np.ndarray, passages: list[tuple[int, int]]) -> np.ndarray:
    """Which of ``words`` (numbers) lie in an occurrence of a passage, given as [start, end) of one occurrence.

    ``sizes`` are the lengths of the texts that the words form; an occurrence lies within one.
    """
    edges, waiting = np.zeros(len(words) + 1, np.int64), list(passages)
    letters = np.stack([words % LETTERS, LETTERS + words // LETTERS], axis=1).ravel().tolist()
    texts = [(2 * int(end - size), tuple(letters[2 * (end - size):2 * end])) for size, end in zip(sizes, np.cumsum(sizes)) if size >= PASSAGE_WORDS]
    while waiting:
        automaton, room = ahocorasick.Automaton(ahocorasick.STORE_LENGTH, ahocorasick.KEY_SEQUENCE), AUTOMATON_WORDS
        while waiting and room > 0:
            start, end = waiting.pop()
            automaton.add_word(tuple(letters[2 * start:2 * end]))
            room -= end - start
        automaton.make_automaton()
        found = np.array([(begin + last + 1 - length, begin + last + 1) for begin, text in texts for last, length in automaton.iter(text)],
                         dtype=np.int64).reshape(-1, 2) // 2
        np.add.at(edges, found[:, 0], 1)
        np.add.at(edges, found[:, 1], -1)
    return np.cumsum(edges)[:-1] > 0


def _remove(docs: pd.DataFrame, places: pd.DataFrame) -> pd.DataFrame:
    """The documents of a shard without the words of recurring passages."""
    if not len(docs):
        return pd.DataFrame({"id": [], "n_words": [], "n_removed": [], "text": []})
    docs = _in_order(docs)
    split = [(text or b"").split() for text in docs["text"]]
    sizes = np.array([len(words) for words in split], dtype=np.int64)
    removed, n_removed = np.zeros(int(sizes.sum()), bool), np.zeros(len(docs), np.int64)
    if len(places):
        known = WordNumbers()
        numbers = np.concatenate([np.fromiter(map(known.__getitem__, words), np.int64) for words in split])
        removed = locate(numbers, sizes, merge_passages(places["place"].to_numpy(np.int64), places["n"].to_numpy()))
    for row, (size, end) in enumerate(zip(sizes, np.cumsum(sizes))):
        gone = removed[end - size:end]
        n_removed[row] = np.count_nonzero(gone)
        if n_removed[row]:
            split[row] = list(compress(split[row], (~gone).tolist()))
    return pd.DataFrame({"id": docs["id"], "n_words": sizes, "n_removed": n_removed, "text": list(map(b" ".join, split))})


def recurring(found: DataFrame) -> DataFrame:
    """The rows of ``found`` (hash, n and others) whose hash occurs twice or more in all; a shard has one row per hash."""
    return found.withColumn("_all", F.sum("n").over(Window.partitionBy("hash"))).filter("_all > 1").drop("_all")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Doc_id, n_words, n_removed and text of every document, without passages that occur more than once.

    Every 35 consecutive words that also occur at another place, in the same or another document, are removed at
    each of their places; the words left are joined by single spaces.  Null and empty texts have no words.  A repeated row
    of 35 words or more repeats its own text, so nothing of it stays.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = math.ceil(size / SHARD_BYTES) or 1
    dealt = docs.select(F.col("doc_id").cast("string").alias("id"), F.col("text").cast("binary").alias("text"),
                        F.pmod(F.xxhash64("doc_id", "text"), F.lit(shards)).cast("int").alias("shard"))
    seeds = recurring(dealt.mapInPandas(_find_seeds, "hash long, shard int, n long"))
    by_shard = dealt.groupBy("shard")
    passages = recurring(by_shard.cogroup(seeds.select("shard", "hash").groupBy("shard"))
                         .applyInPandas(_find_passages, "hash long, shard int, place int, n int"))
    kept = (by_shard.cogroup(passages.select("shard", "place", "n").groupBy("shard"))
            .applyInPandas(_remove, "id string, n_words long, n_removed long, text binary"))
    return kept.select(F.col("id").cast(docs.schema["doc_id"].dataType).alias("doc_id"), "n_words", "n_removed", F.col("text").cast("string").alias("text"))
