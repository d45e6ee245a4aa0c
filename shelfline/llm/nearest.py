"""Exact nearest vectors by inner product, through a vector-approximation file.

Each block of vectors is kept twice: as coarse cells and exactly.  A query first scans
the cells, which bound the score of every vector from above.  It then reads exact vectors
in order of their bounds until no bound left can reach its k-th best score.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline.session import new_stage_root, stage

CELLS = 64  # per dimension
VECTORS_IN_BLOCK = 8192
QUERIES_IN_BLOCK = 2048


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int,
                 cells: int = CELLS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query row, vector id, score) of the ``k`` best vectors of a block for each query.

    Both sides hold whole numbers as floats.  Equal scores go to the smaller id; a vector
    with the query's own id is left out.
    """
    low = vectors.min(0)
    width = np.maximum(1, np.ceil((vectors.max(0) - low + 1) / cells))
    corners = low + np.floor((vectors - low) / width) * width
    bounds = queries @ corners.T + (np.maximum(queries, 0) @ (width - 1))[:, None]
    found = []
    for row, (own, query) in enumerate(zip(query_ids, queries)):
        order = np.argsort(-bounds[row], kind="stable")
        best_ids, best = np.empty(0, ids.dtype), np.empty(0)
        read, step = 0, 16 * (k + 1)
        while read < len(ids) and (len(best) < k or best[-1] <= bounds[row][order[read]]):
            some = order[read:read + step]
            some = some[ids[some] != own]
            best_ids = np.concatenate([best_ids, ids[some]])
            best = np.concatenate([best, vectors[some] @ query])
            top = np.lexsort((best_ids, -best))[:k]
            best_ids, best = best_ids[top], best[top]
            read, step = read + step, 2 * step
        found.append((np.full(len(best), row), best_ids, best))
    return tuple(np.concatenate(x) for x in zip(*found))


def whole_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """Vec_id and ``whole`` = floor(scale * component); vectors that are null, empty or hold a
    null or non-finite component are left out."""
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    return vectors.filter(F.col("embedding").isNotNull() & (F.size("embedding") > 0)).filter(sound).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("whole"))


def nearest(vectors: DataFrame, every: int = 50, k: int = 5, scale: int = 256) -> DataFrame:
    """Query_id, rank, vec_id and score of the ``k`` best other vectors for each query.

    Queries are the vectors whose vec_id is divisible by ``every``; all vectors are candidates.
    Only vectors of the query's length are compared.  Scores are inner products of the
    whole-number vectors, exact up to 2^53.  Of equal vectors only the k + 1 smallest ids
    can be among the best, so others are set aside before the search.  Blocks of queries
    meet blocks of vectors; each pair of blocks is a task of bounded size.
    """
    spark = vectors.sparkSession
    root = new_stage_root(spark)
    usable = whole_vectors(vectors, scale).withColumn("dims", F.size("whole"))
    queries = stage(usable.filter(F.col("vec_id") % every == 0), f"{root}/queries")
    alike = Window.partitionBy("whole").orderBy("vec_id")
    data = stage(usable.withColumn("_nth", F.row_number().over(alike)).filter(F.col("_nth") <= k + 1).drop("_nth"),
                 f"{root}/vectors")
    data_blocks = max(1, math.ceil(data.count() / VECTORS_IN_BLOCK))
    query_blocks = max(1, math.ceil(queries.count() / QUERIES_IN_BLOCK))

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return df.select("vec_id", "whole", "dims", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias(own),
                         F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))).alias(other))

    keys = ["query_block", "data_block", "dims"]

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or held.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        query_ids = asked["vec_id"].to_numpy()
        rows, ids, scores = search_block(held["vec_id"].to_numpy(), np.stack(held["whole"]), query_ids,
                                         np.stack(asked["whole"]), k)
        return pd.DataFrame({"query_id": query_ids[rows], "vec_id": ids, "score": scores.astype(np.int64)})

    found = (dealt(queries, "query_block", query_blocks, "data_block", data_blocks).groupBy(*keys)
             .cogroup(dealt(data, "data_block", data_blocks, "query_block", query_blocks).groupBy(*keys))
             .applyInPandas(search, "query_id long, vec_id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
