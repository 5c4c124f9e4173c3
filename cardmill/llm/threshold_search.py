"""Exact top-k by inner product with Fagin's threshold algorithm.

The vectors are dealt into blocks of bounded size. A block keeps one list per
dimension, sorted by that component. A query walks all lists in step, from the
top where its own component is positive and from the bottom where it is
negative, and scores every vector it meets. What it has not met can't score more
than the query's product with the components at the current depth; once that
bound is below the k-th best score, the block is done.

Queries come in blocks too. Each pair of a query block and a vector block is a
task of its own; the best k of all blocks are merged per query.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors, and queries, in one block.
VECTORS = 8192
QUERIES = 2048
#: Rows of the sorted lists read before the bound is tested first; doubled each time.
FIRST_DEPTH = 32


def whole_components(vector: Column, scale: int = 1024) -> Column:
    """floor(scale * x) of each component; null if the vector is null or has a null or non-finite component."""
    doubles = vector.cast("array<double>")
    bad = F.exists(doubles, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad, F.transform(doubles, lambda x: F.floor(x * scale)))


def sorted_lists(vectors: np.ndarray) -> np.ndarray:
    """For every dimension, the rows in descending order of that component."""
    return np.argsort(-vectors, axis=0, kind="stable").T


def best_in_block(query: np.ndarray, own: int, ids: np.ndarray, vectors: np.ndarray, lists: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(ids, scores) of the k best rows of a block; ties go to smaller ids, and the row ``own`` is left out."""
    n = len(ids)
    dims = np.flatnonzero(query)
    down = query[dims] > 0
    seen = np.zeros(n, bool)
    seen[ids == own] = True
    rows, scores = np.zeros(0, np.int64), np.zeros(0, vectors.dtype)
    low, high = 0, min(FIRST_DEPTH, n)
    while True:
        met = np.zeros(n, bool)
        met[lists[dims[down], low:high]] = True
        met[lists[dims[~down], n - high:n - low]] = True
        if not len(dims):
            met[:] = True
        new = np.flatnonzero(met & ~seen)
        seen[new] = True
        rows, scores = np.concatenate((rows, new)), np.concatenate((scores, vectors[new] @ query))
        if len(rows) > k:
            keep = scores >= np.partition(scores, -k)[-k]
            rows, scores = rows[keep], scores[keep]
        edge = np.where(down, lists[dims, high - 1], lists[dims, n - high]) if len(dims) else dims
        if high == n or not len(dims) or len(rows) >= k and vectors[edge, dims] @ query[dims] < scores.min():
            order = np.lexsort((ids[rows], -scores))[:k]
            return ids[rows[order]], scores[order]
        low, high = high, min(2 * high, n)


def _search(k: int):
    def of(queries: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(queries) and len(block):
            vectors, asked = np.stack(block["vector"].to_list()), np.stack(queries["vector"].to_list())
            # Sums below 2**53 are exact in doubles, which are faster.
            largest = float(np.abs(vectors).max(initial=0)) * float(np.abs(asked).max(initial=0)) * max(1, vectors.shape[1])
            if largest < 2 ** 53:
                vectors, asked = vectors.astype(np.float64), asked.astype(np.float64)
            ids, lists = block["id"].to_numpy(), sorted_lists(vectors)
            for own, query in zip(queries["id"].to_numpy(), asked, strict=True):
                found, scores = best_in_block(query, own, ids, vectors, lists, k)
                out.append(pd.DataFrame({"query_id": own, "id": found, "score": scores.astype(np.int64)}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "id": [], "score": []}, dtype="int64")

    return of


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(query_id, rank, id, score): the k rows of ``vectors`` with the highest inner product for every query.

    Both inputs have ``id`` (long) and ``vector`` (array<bigint>). Rows with a null id or
    vector take no part; of rows with one id, the largest vector counts. A query
    never finds the row with its own id, and meets only vectors of its own length.
    """
    def single(rows: DataFrame) -> DataFrame:
        return rows.where("id is not null and vector is not null").groupBy("id").agg(F.max("vector").alias("vector"))

    def dealt(rows: DataFrame, most: int, name: str) -> tuple[DataFrame, int]:
        blocks = max(1, -(-rows.count() // most))
        return rows.withColumn(name, F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn("size", F.size("vector")), blocks

    def every(n: int, name: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)

    asked, query_blocks = dealt(single(queries), QUERIES, "q")
    given, vector_blocks = dealt(single(vectors), VECTORS, "v")
    keys = ["size", "q", "v"]
    found = (asked.select("*", every(vector_blocks, "v")).groupBy(*keys)
             .cogroup(given.select("*", every(query_blocks, "q")).groupBy(*keys))
             .applyInPandas(_search(k), "query_id long, id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
