"""Benchmark passages in a training corpus, found through positional postings.

The corpus is indexed in shards: each task turns its documents into one stream of word numbers
and lists the places of every word that the tests use.  A test window is looked up from its
rarest word in the shard: the word's places, moved back by its offset, are candidate starts,
and the lists of the next rarer words thin them out.  What all words confirm is an exact
phrase; what most confirm is a near one.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.session import bound_batches, new_stage_root, stage

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")  # in lower-cased UTF-8
WINDOW_WORDS = 10
# Words of a test window that must be in place for a near match.
NEAR_WORDS = 9
# Test windows that one pass over the corpus looks up; a larger set of tests takes more passes.
WINDOWS_IN_PASS = 200_000
CHARS_AT_ONCE = 4_000_000


def words_of(text: str | None) -> list[bytes]:
    """Words in lower case (A-Z only): digits, letters and all characters outside ASCII."""
    return WORD.findall((text or "").encode("utf-8", "replace").lower())


class Windows:
    """Test windows as word numbers: ``terms`` has a row per window, padded with 0."""

    def __init__(self, phrases: list[bytes], items: list[list[int]], min_words: int | None = None):
        split = [p.split() for p in phrases]
        self.numbers = {w: n for n, w in enumerate(dict.fromkeys(w for p in split for w in p), 1)}
        self.lengths = np.array([len(p) for p in split], dtype=np.int64)
        self.width = int(self.lengths.max()) if split else 0
        self.terms = np.array([[self.numbers[w] for w in p] + [0] * (self.width - len(p)) for p in split],
                              dtype=np.int64).reshape(len(split), self.width)
        self.items = items
        self.misses = np.zeros(len(split), np.int64) if min_words is None else np.maximum(0, self.lengths - min_words)

    def find(self, stream: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(window, start) of every match in a stream of word numbers; 0 is any other word."""
        if not len(self.terms):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        frequency = np.bincount(stream, minlength=len(self.numbers) + 1)
        used = self.terms > 0
        rarity = np.argsort(np.where(used, frequency[self.terms], np.iinfo(np.int64).max), axis=1, kind="stable")
        places = np.argsort(stream, kind="stable")  # the postings, term after term
        first = np.concatenate([[0], np.cumsum(frequency)])
        padded = np.concatenate([np.zeros(self.width, np.int64), stream, np.zeros(self.width, np.int64)])
        misses, found = self.misses, []
        # A match with m misses has at least one of any m + 1 words in place.
        for anchor in range(int(misses.max(initial=0)) + 1):
            rows = np.flatnonzero((anchor <= misses) & (anchor < self.lengths))
            offset = rarity[rows, anchor]
            term = self.terms[rows, offset]
            count = frequency[term]
            window = np.repeat(rows, count)
            nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            start = places[np.repeat(first[term], count) + nth] - np.repeat(offset, count)
            missed = np.zeros(len(window), np.int64)
            for turn in range(self.width):
                at = rarity[window, turn]
                wanted = self.terms[window, at]
                missed += (wanted > 0) & (padded[start + at + self.width] != wanted)
                keep = missed <= misses[window]
                window, start, missed = window[keep], start[keep], missed[keep]
            found.append(np.stack([window, start]))
        both = np.concatenate(found, axis=1) if found else np.empty((2, 0), np.int64)
        return tuple(both if len(found) == 1 else np.unique(both, axis=1))


def _search(windows: Windows, texts: list[str | None]) -> pd.DataFrame:
    """n_words, runs (start, end of hit words) and items found in each text; exact_runs and exact_items without near matches."""
    split = [words_of(t) for t in texts]
    sizes = np.array([len(w) for w in split], dtype=np.int64)
    begins = np.cumsum(sizes + 1) - sizes - 1  # a 0 between documents keeps matches inside them
    number = windows.numbers.get
    stream = np.zeros(int((sizes + 1).sum()), dtype=np.int64)
    for begin, words in zip(begins, split):
        stream[begin:begin + len(words)] = np.fromiter(map(number, words, repeat(0)), np.int64, len(words))
    window, start = windows.find(stream)
    # A near match may reach over the ends of its document; only words inside count.
    doc = np.searchsorted(begins, start + windows.lengths[window] // 2, "right") - 1
    low, high = begins[doc], begins[doc] + sizes[doc]
    in_place = np.zeros(len(window), dtype=np.int64)
    for turn in range(windows.width):
        at = start + turn
        inside = (at >= low) & (at < high) & (turn < windows.lengths[window])
        in_place += inside & (stream[np.clip(at, 0, len(stream) - 1)] == windows.terms[window, turn])
    missed = windows.lengths[window] - in_place
    end = np.minimum(start + windows.lengths[window], high)
    start = np.maximum(start, low)
    out = {"n_words": sizes}
    for prefix, most in (("", windows.misses[window]), ("exact_", 0)):
        keep = missed <= most
        edges = np.zeros(len(stream) + 1, dtype=np.int64)
        np.add.at(edges, start[keep], 1)
        np.add.at(edges, end[keep], -1)
        hit = np.concatenate([[0], (np.cumsum(edges) > 0).astype(np.int8), [0]])
        runs, items = defaultdict(list), defaultdict(set)
        for a, b in np.flatnonzero(np.diff(hit)).reshape(-1, 2):
            of = int(np.searchsorted(begins, a, "right")) - 1
            runs[of].append({"start": int(a - begins[of]), "end": int(b - begins[of])})
        for of, w in set(zip(doc[keep].tolist(), window[keep].tolist())):
            items[of].update(windows.items[w])
        out[f"{prefix}runs"] = [runs.get(i, []) for i in range(len(texts))]
        out[f"{prefix}items"] = [sorted(items.get(i, ())) for i in range(len(texts))]
    return pd.DataFrame(out)


def test_windows(benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Distinct windows (phrase, items) of all test items; a shorter item is one window.

    Windows of items without id are searched too, but name no item.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for item, text in zip(batch["item_id"], batch["text"]):
                words = words_of(text)
                if words:
                    phrases = {b" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))}
                    yield pd.DataFrame({"item_id": item, "phrase": sorted(phrases)})

    # As strings, since pandas would turn numbers into floats beside a null.
    return (benchmark.select(F.col("item_id").cast("string"), "text")
            .mapInPandas(cut, "item_id string, phrase binary")
            .groupBy("phrase").agg(F.collect_set(F.col("item_id").cast("long")).alias("items")))


def passes(windows: DataFrame, min_words: int | None) -> Iterator[Windows]:
    """The windows that one pass over the corpus after the other looks up."""
    number = max(1, math.ceil(windows.count() / WINDOWS_IN_PASS))
    for turn in range(number):
        part = windows.filter(F.pmod(F.xxhash64("phrase"), F.lit(number)) == turn).toPandas()
        yield Windows([bytes(p) for p in part["phrase"]], [list(i) for i in part["items"]], min_words)


RUNS, ITEMS = "cast(array() as array<struct<start:int,end:int>>)", "cast(array() as array<bigint>)"
FOUND = {"n_words": "0L", "runs": RUNS, "items": ITEMS, "exact_runs": RUNS, "exact_items": ITEMS}


def find_contamination(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS,
                       min_words: int | None = None, keep: list[str] | None = None) -> DataFrame:
    """Add the columns of FOUND to every document, whose other columns (or those in ``keep``) stay.

    ``runs`` are the stretches of words [start, end) inside occurrences of test windows and
    ``items`` the tests these belong to.  With ``min_words``, a window also matches where at least so
    many of its words are in place; ``exact_runs`` and ``exact_items`` leave such matches out.  Null and empty texts have no words; test items without words
    have no windows; repeated rows are searched each.
    """
    root = new_stage_root(docs.sparkSession)
    windows = stage(test_windows(benchmark, size), f"{root}/windows")
    all_known = list(passes(windows, min_words))
    kept = docs.drop(*FOUND)
    out = kept.columns if keep is None else keep
    found = kept.withColumns({name: F.expr(empty) for name, empty in FOUND.items()})
    for number, known in enumerate(all_known):
        last = number == len(all_known) - 1
        schema = found.select(*(out if last else kept.columns), *FOUND).schema

        def look_up(batches: Iterator[pd.DataFrame], known: Windows = known,
                    names: list[str] = schema.names) -> Iterator[pd.DataFrame]:
            for batch in batches:
                chars = batch["text"].str.len().fillna(0).cumsum()
                for _, some in batch.groupby((chars // CHARS_AT_ONCE).to_numpy()):
                    some = some.reset_index(drop=True)
                    new = _search(known, some["text"].tolist())
                    some["n_words"] = new["n_words"]
                    for name in list(FOUND)[1:]:
                        some[name] = [[*a, *b] for a, b in zip(some[name], new[name])]
                    yield some[names]

        found = found.mapInPandas(look_up, schema)
        if not last:
            found = stage(found, f"{root}/pass-{number}")
    return found.withColumns({name: F.array_distinct(name) for name in ("items", "exact_items")})


def hit_words(runs: str = "runs"):
    """How many words the runs cover, overlaps counted once."""
    start = F.struct(F.lit(0).alias("reach"), F.lit(0).alias("total"))
    return F.aggregate(F.array_sort(runs), start, lambda done, run: F.struct(
        F.greatest(done["reach"], run["end"]).alias("reach"),
        (done["total"] + F.greatest(F.lit(0), run["end"] - F.greatest(run["start"], done["reach"]))).alias("total")),
        lambda done: done["total"].cast("long"))


def report(docs: DataFrame, benchmark: DataFrame, near_words: int = NEAR_WORDS) -> DataFrame:
    """What exact and near passages of test items cover of every document.

    Doc_id, n_words, n_hit, n_items, items_sha256 and contaminated tell of exact passages.
    N_near_hit, n_near_items and near_items (ids, comma-joined) tell of those that only near
    ones add: words that no exact passage covers and items without one.
    """
    found = find_contamination(docs.select("doc_id", "text"), benchmark, min_words=near_words, keep=["doc_id"])
    names = F.array_sort(F.transform("exact_items", lambda i: i.cast("string")))
    near = F.array_sort(F.array_except("items", "exact_items"))
    hits = found.select("doc_id", "n_words", hit_words("exact_runs").alias("n_hit"), F.size("exact_items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"), hit_words("runs").alias("_all"), near.alias("_near"))
    return hits.select("doc_id", "n_words", "n_hit", "n_items", "items_sha256", (F.col("n_hit") > 0).alias("contaminated"),
                       (F.col("_all") - F.col("n_hit")).alias("n_near_hit"), F.size("_near").cast("long").alias("n_near_items"),
                       F.array_join(F.transform("_near", lambda i: i.cast("string")), ",").alias("near_items"))


def finder(known: Windows):
    """A function of a text column: whether the text has any of the windows."""
    @F.pandas_udf("boolean")
    def has_window(texts: pd.Series) -> pd.Series:
        slices = texts.str.len().fillna(0).cumsum() // CHARS_AT_ONCE
        return pd.concat([_search(known, some.tolist())["runs"].map(bool) for _, some in texts.groupby(slices.to_numpy())], ignore_index=True)

    return has_window


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, near_words: int = NEAR_WORDS) -> DataFrame:
    """The documents without any passage of a test item, exact or near, with all their columns.

    Near ones go too: a test item with a word changed gives its answer away as well.
    """
    bound_batches(docs.sparkSession)
    windows = stage(test_windows(benchmark), f"{new_stage_root(docs.sparkSession)}/windows")
    for known in passes(windows, near_words):
        docs = docs.filter(~finder(known)("text"))
    return docs
