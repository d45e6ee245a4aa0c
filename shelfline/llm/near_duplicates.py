"""Documents that share most of their word shingles, found exactly.

Two documents link when the Jaccard similarity of their shingle sets reaches a threshold.
Most shingles of a corpus occur once, so the join first counts in how many documents each
occurs and keeps only documents with enough shared ones.  Of those, the rarest shingles
form a prefix that linked documents must have in common.  A document whose prefix would bring
many candidates gets a longer one and must match it more often.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.llm.components import components
from shelfline.session import new_stage_root, stage

SHINGLE_WORDS = 5
PERCENT = 80
CHARS_AT_ONCE = 1_000_000
# Text whose shingles one bucket counts: buckets grow in number with the corpus, not in size.
BYTES_IN_BUCKET = 8_000_000
DOCS_IN_BLOCK = 1024
# Documents from which on a token's pairs are counted all at once.
MANY_DOCS = 24
# What verifying a candidate costs, in postings read.
VERIFY_COST = 20
ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                0xA0761D6478BD642F], dtype=np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * ODD[3]
    return x ^ (x >> np.uint64(32))


def shingle_sets(texts: list[str | None], size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """The distinct shingles of each text as sorted 64-bit hashes.

    Words are what white space (ASCII) separates, with A-Z in lower case.  A text of fewer words
    than ``size`` is one shingle; one without words has none.
    """
    split = [(t or "").encode("utf-8", "replace").lower().split() for t in texts]
    every = [w for words in split for w in words]
    hashed = pd.util.hash_array(np.array(every, dtype=object), categorize=False) if every else np.empty(0, np.uint64)
    factors = _mixed(np.arange(1, size + 1, dtype=np.uint64) * ODD[0]) | np.uint64(1)
    rolled = np.zeros(max(0, len(hashed) - size + 1), dtype=np.uint64)
    for k in range(size):
        rolled += _mixed(hashed[k:k + len(rolled)] * factors[k])
    rolled, sets, at = _mixed(rolled), [], 0
    for words in split:
        if len(words) >= size:
            sets.append(np.unique(rolled[at:at + len(words) - size + 1]))
        elif words:
            whole = _mixed(hashed[at:at + len(words)] * factors[:len(words)]).sum(dtype=np.uint64)
            sets.append(_mixed(np.array([whole + np.uint64(len(words))])))
        else:
            sets.append(np.empty(0, np.uint64))
        at += len(words)
    return sets


def _deal(buckets: int, size: int):
    """Deal the shingles of each stretch of documents to buckets by hash, in binary columns."""
    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        stretch = TaskContext.get().partitionId() << 32
        for batch in batches:
            chars = batch["text"].str.len().fillna(0).cumsum() // CHARS_AT_ONCE
            for _, some in batch.groupby(chars.to_numpy()):
                sets = shingle_sets(some["text"].tolist(), size)
                sizes = np.array([len(s) for s in sets], dtype=np.int64)
                tokens = np.concatenate(sets)
                bucket = (tokens % np.uint64(buckets)).astype(np.int64)
                doc = np.repeat(np.arange(len(sets)), sizes)
                order = np.argsort(bucket, kind="stable")
                ends = np.cumsum(np.bincount(bucket, minlength=buckets))
                rows = []
                for b, (a, z) in enumerate(zip([0, *ends[:-1]], ends)):
                    if z > a or b == 0:
                        held = np.bincount(doc[order[a:z]], minlength=len(sets)).astype(np.int32)
                        rows.append((b, stretch, held.tobytes(), tokens[order[a:z]].tobytes(), None, None))
                rows[0] = (*rows[0][:4], some["key"].to_numpy(np.int64).tobytes(), sizes.tobytes())
                yield pd.DataFrame(rows, columns=["bucket", "stretch", "held", "tokens", "ids", "sizes"])
                stretch += 1

    return deal


def _count(rows: pd.DataFrame) -> pd.DataFrame:
    """Keep the shingles of one bucket that several documents have, with how many do."""
    tokens = [np.frombuffer(t, np.uint64) for t in rows["tokens"]]
    _, inverse, counts = np.unique(np.concatenate(tokens), return_inverse=True, return_counts=True)
    docs_with, at, out = counts[inverse], 0, []
    for own, held in zip(tokens, rows["held"]):
        held = np.frombuffer(held, np.int32)
        docs = docs_with[at:at + len(own)]
        shared = docs > 1
        out.append((np.repeat(np.arange(len(held), dtype=np.int32), held)[shared].tobytes(), own[shared].tobytes(),
                    docs[shared].astype(np.int64).tobytes()))
        at += len(own)
    rows = rows[["stretch", "ids", "sizes"]].reset_index(drop=True)
    rows[["doc", "tokens", "docs_with"]] = pd.DataFrame(out)
    return rows[(rows["tokens"].str.len() > 0) | rows["ids"].notna()]


def choose_prefix(docs_with: np.ndarray, size: int, percent: int = PERCENT) -> tuple[int, int, int]:
    """(matches required, length of the prefix, length of the shortest prefix) for one document.

    ``docs_with`` holds, rarest first, the number of documents with each of its shared
    shingles.  A prefix that must be matched k times is k - 1 longer than the shortest.  Its
    postings bring at most their number divided by k as candidates, each of which costs a verification.
    """
    need = -(-percent * size // 100)
    shortest = size - need + 1 - (size - len(docs_with))  # shingles of its own come first and match nothing
    matches = np.arange(1, need + 1)
    lengths = np.clip(shortest + matches - 1, 0, len(docs_with))
    read = np.concatenate([[0], np.cumsum(docs_with - 1)])[lengths]
    best = int(np.argmin(read + VERIFY_COST * read / matches))
    return int(matches[best]), int(lengths[best]), int(lengths[0])


def _gather(percent: int):
    """Bring the shared shingles of a stretch's documents together again."""
    def gather(rows: pd.DataFrame) -> pd.DataFrame:
        head = rows[rows["ids"].notna()].iloc[0]
        ids, sizes = np.frombuffer(head["ids"], np.int64), np.frombuffer(head["sizes"], np.int64)
        doc = np.concatenate([np.frombuffer(d, np.int32) for d in rows["doc"]])
        tokens = np.concatenate([np.frombuffer(t, np.uint64) for t in rows["tokens"]])
        docs_with = np.concatenate([np.frombuffer(d, np.int64) for d in rows["docs_with"]])
        shared = np.bincount(doc, minlength=len(ids))
        close = (100 * shared >= percent * sizes) & (sizes > 0)
        keep = close[doc]
        doc, tokens, docs_with = doc[keep], tokens[keep], docs_with[keep]
        order = np.lexsort((tokens, docs_with, doc))
        tokens, docs_with = tokens[order].astype(np.int64), docs_with[order]
        names, at = ("same", "shared", "prefix", "matches", "length"), 0
        out = {name: np.full(len(ids), None, dtype=object) for name in names}
        for number in np.flatnonzero(close):
            own, with_it = tokens[at:at + shared[number]], docs_with[at:at + shared[number]]
            at += len(own)
            matches, length, shortest = choose_prefix(with_it, int(sizes[number]), percent)
            same = hashlib.blake2b(own.tobytes(), digest_size=16).digest() if len(own) == sizes[number] else None
            for name, value in zip(names, (same, own.tobytes(), own[:shortest], matches, length)):
                out[name][number] = value
        return pd.DataFrame({"key": ids, "n_shingles": sizes, **out})

    return gather


def shared_counts(doc: np.ndarray, token: np.ndarray, docs: int) -> np.ndarray:
    """How many tokens each two of ``docs`` documents share, from (document, token) postings."""
    order = np.argsort(token, kind="stable")
    doc, token = doc[order].astype(np.int64), token[order]
    first = np.flatnonzero(np.concatenate([[True], token[1:] != token[:-1]]))
    length = np.diff(np.concatenate([first, [len(token)]]))
    counts = np.zeros(docs * docs, dtype=np.int32)
    many = np.flatnonzero(length > MANY_DOCS)
    for at in range(0, len(many), 2048):  # tokens that many documents have: as a product of matrices
        some = many[at:at + 2048]
        has = np.zeros((docs, len(some)), dtype=np.float32)
        for column, token_number in enumerate(some):
            has[doc[first[token_number]:first[token_number] + length[token_number]], column] = 1
        counts += (has @ has.T).astype(np.int32).ravel()
    for size in np.unique(length[(length > 1) & (length <= MANY_DOCS)]):
        starts = first[length == size]
        step = max(1, 2_000_000 // int(size) ** 2)
        for at in range(0, len(starts), step):
            lists = doc[starts[at:at + step, None] + np.arange(size)]
            np.add.at(counts, (lists[:, :, None] * docs + lists[:, None, :]).ravel(), 1)
    return counts.reshape(docs, docs)


def linked(docs: pd.DataFrame, percent: int = PERCENT) -> np.ndarray:
    """Which two documents of a block link: candidates by their prefixes, verified by all they share."""
    tokens = [np.frombuffer(t, np.int64) for t in docs["shared"]]
    size, need = docs["n_shingles"].to_numpy(np.int64), docs["matches"].to_numpy(np.int64)

    def postings(lengths: list[int]) -> tuple[np.ndarray, np.ndarray]:
        return np.repeat(np.arange(len(docs)), lengths), np.concatenate([t[:n] for t, n in zip(tokens, lengths)])

    matches = shared_counts(*postings(docs["length"].astype(int).tolist()), len(docs))
    candidate = (matches > 0) & (matches >= np.minimum.outer(need, need))
    np.fill_diagonal(candidate, False)
    some = candidate.any(axis=0)
    both = shared_counts(*postings([len(t) * int(s) for t, s in zip(tokens, some)]), len(docs))
    return candidate & (100 * both >= percent * (np.add.outer(size, size) - both))


def _match(percent: int):
    def match(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, docs in rows.groupby("cluster"):
            docs = docs.drop_duplicates("key")
            ids, part = docs["key"].to_numpy(), docs["part"].to_numpy()
            links = linked(docs, percent)
            if len(np.unique(part)) > 1:  # pairs within one part are the matter of another task
                links &= part[:, None] != part[None, :]
            elif docs["low"].iloc[0] != docs["high"].iloc[0]:
                continue
            left = np.ones(len(ids), dtype=bool)
            while left.any():  # a tree of links for each component instead of all of them
                reached = np.zeros(len(ids), dtype=bool)
                reached[np.flatnonzero(left)[0]] = True
                edge = reached
                while edge.any():
                    edge = links[edge].any(axis=0) & ~reached
                    reached = reached | edge
                out.append(pd.DataFrame({"a": ids[reached], "b": ids[reached].min(), "links": links[reached].sum(axis=1)}))
                left &= ~reached
        return pd.concat(out) if out else pd.DataFrame({"a": [], "b": [], "links": []})

    return match


def row_key() -> Column:
    """A number for each distinct pair of id and text: ids may be null or repeat with other texts."""
    return F.xxhash64("doc_id", "text")


def grouped(docs: DataFrame, percent: int = PERCENT, size: int = SHINGLE_WORDS) -> DataFrame:
    """Key, n_shingles, component (one of the keys that links lead to) and n_links of each distinct row.

    Documents with equal sets are joined once, through the one with the smallest key.
    """
    spark = docs.sparkSession
    root = new_stage_root(spark)
    size_of_all = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = math.ceil((size_of_all + 1) / BYTES_IN_BUCKET)
    binary = "held binary, tokens binary, ids binary, sizes binary"
    every = stage(
        docs.select(row_key().alias("key"), "text").mapInPandas(_deal(buckets, size), f"bucket int, stretch long, {binary}")
        .groupBy("bucket").applyInPandas(_count, "stretch long, ids binary, sizes binary, doc binary, tokens binary, docs_with binary")
        .groupBy("stretch").applyInPandas(_gather(percent), "key long, n_shingles long, same binary, shared binary, "
                                          "prefix array<long>, matches long, length long"), f"{root}/documents")

    close = every.filter("shared is not null")
    first = close.filter("same is not null").groupBy("same").agg(F.min("key").alias("first"))
    copies = stage(close.select("key", "same").join(first, "same").filter("key <> first").select("key", "first"),
                   f"{root}/copies")
    single = close.join(copies.select("key"), "key", "left_anti")

    # Documents that share a prefix shingle, directly or through others, are compared together.
    postings = single.select("key", F.explode("prefix").alias("token"))
    hubs = postings.groupBy("token").agg(F.min("key").alias("b")).join(postings, "token")
    clusters = components(hubs.select(F.col("key").alias("a"), "b"))
    parts = clusters.groupBy("component").agg(F.ceil(F.count("*") / DOCS_IN_BLOCK).alias("parts"))
    members = stage(clusters.join(parts, "component").select(F.col("node").alias("key"), F.col("component").alias("cluster"),
                                                             "parts"), f"{root}/members")
    bundles = max(1, math.ceil(members.count() / DOCS_IN_BLOCK))
    own = F.pmod(F.xxhash64("key"), F.col("parts"))
    paired = (single.join(members, "key")
              .select("key", "cluster", "parts", "n_shingles", "shared", "matches", "length", own.alias("part"),
                      F.explode(F.expr("sequence(0L, parts - 1)")).alias("other"))
              .withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other")))
    # Small clusters go to a task in bundles; each two parts of a large one are a task.
    together = F.when(F.col("parts") == 1, F.pmod(F.xxhash64("cluster"), F.lit(bundles))).otherwise(F.col("cluster"))
    found = stage(paired.groupBy(together.alias("_task"), F.col("parts") == 1, "low", "high")
                  .applyInPandas(_match(percent), "a long, b long, links long"), f"{root}/links")

    groups = components(found.select("a", "b"))
    links = found.groupBy(F.col("a").alias("_of")).agg(F.sum("links").alias("n_links"))
    known = (every.select("key", "n_shingles").dropDuplicates(["key"]).join(copies.dropDuplicates(["key"]), "key", "left")
             .withColumn("_first", F.coalesce("first", "key")))
    return (known.join(groups, F.col("_first") == F.col("node"), "left").join(links, F.col("_first") == F.col("_of"), "left")
            .select("key", "n_shingles", F.coalesce("component", "_first").alias("component"),
                    F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")))


def near_duplicates(docs: DataFrame, percent: int = PERCENT, size: int = SHINGLE_WORDS) -> DataFrame:
    """Doc_id, n_shingles, component_id and n_links of every row.

    Documents link when ``100 * intersection >= percent * union`` of their shingle sets.
    Component_id is the smallest doc_id that links lead to, the document's own included; n_links
    counts the other shingle sets that the document's own links with.  Documents without
    words (null or empty texts) link with nothing.  Rows that share a doc_id are each judged by
    their own text.  A null doc_id is no id: it names a group only if all in it are null.
    """
    root = new_stage_root(docs.sparkSession)
    rows = stage(docs.select(row_key().alias("key"), "doc_id").join(grouped(docs, percent, size), "key"), f"{root}/rows")
    names = rows.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return rows.join(names, "component").select("doc_id", "n_shingles", "component_id", "n_links")


def keep_one(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: the one with the smallest id.

    Repeated rows are such a group too.  Of rows that share id and text, a hash of all columns
    chooses one.
    """
    root = new_stage_root(docs.sparkSession)
    rows = stage(docs.select(row_key().alias("_key"), "doc_id").groupBy("_key", "doc_id").agg(F.count("*").alias("times"))
                 .join(grouped(docs, percent).select(F.col("key").alias("_key"), "component"), "_key"), f"{root}/rows")
    first = rows.groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_key")).alias("first"))
    others = stage(rows.select("_key").join(first.select("first._key"), "_key", "left_anti"), f"{root}/others")
    left = docs.withColumn("_key", row_key()).join(others, "_key", "left_anti")
    repeated = rows.filter("times > 1").select("_key")
    if repeated.isEmpty():
        return left.select(*docs.columns)
    turn = F.row_number().over(Window.partitionBy("_key").orderBy(F.xxhash64(*docs.columns)))
    once = left.join(repeated, "_key", "left_semi").withColumn("_turn", turn).filter("_turn = 1")
    return left.join(repeated, "_key", "left_anti").select(*docs.columns).unionByName(once.select(*docs.columns))
