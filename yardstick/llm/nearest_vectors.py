"""Exact search for the vectors of highest inner product: every query meets every candidate in products of whole matrices."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yardstick.llm.settled import settle

QUERIES_PER_GROUP = 4_000
CANDIDATES_PER_GROUP = 20_000
#: So many queries of a group are scored at once, which bounds the matrix of scores.
QUERIES_AT_ONCE = 128
#: The best scores of lots of this many candidates give a score that the result needs at least.
LOT = 16
FOUND = ("query_id", "vec_id", "score")


def scaled_vector(vector: Column, factor: int = 64) -> Column:
    """``floor(factor * x)`` of each component; null if the vector is null or holds a null or a number that isn't finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(F.lit(factor) * x.cast("double"))))


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return vectors.combine_chunks().flatten().to_numpy().reshape(len(vectors), -1)


def _exact_type(*sides: np.ndarray) -> type:
    """The fastest type in which inner products of rows of both sides are exact."""
    greatest = float(np.prod([np.abs(side.astype(np.float64)).max(initial=0) for side in sides])) * sides[0].shape[1]
    return np.float32 if greatest < 2**24 else np.float64 if greatest < 2**53 else np.int64


def _least_needed(scores: np.ndarray, k: int) -> np.ndarray:
    """For each row a score that at least ``k`` of its scores reach, and few others."""
    lots = scores.shape[1] // LOT
    if lots < k:
        return scores.min(axis=1)
    best = scores[:, :lots * LOT].reshape(len(scores), LOT, lots).max(axis=1)
    return np.partition(best, lots - k, axis=1)[:, lots - k]


def search_group(queries: pa.Table, stored: pa.Table, k: int) -> pa.Table:
    """The ``k`` best of the vectors ``stored`` for each of ``queries``, as query_id, vec_id and score."""
    stored = stored.sort_by("vec_id")
    ids, vectors = stored["vec_id"].to_numpy(), _matrix(stored["vector"])
    query_ids, wanted = queries["vec_id"].to_numpy(), _matrix(queries["vector"])
    kind = _exact_type(vectors, wanted)
    vectors, wanted = vectors.astype(kind).T, wanted.astype(kind)
    left_out = np.iinfo(kind).min if kind is np.int64 else -np.inf
    own = np.stack([np.searchsorted(ids, query_ids, side) for side in ("left", "right")], axis=1)
    sizes, found, reached = [], [], []
    for first in range(0, len(wanted), QUERIES_AT_ONCE):
        now = slice(first, first + QUERIES_AT_ONCE)
        scores = wanted[now] @ vectors
        for row, (begin, end) in zip(scores, own[now]):
            row[begin:end] = left_out
        for row, least in zip(scores, _least_needed(scores, k)):
            among = np.flatnonzero((row >= least) & (row > left_out))
            best = among[np.argsort(-row[among], kind="stable")[:k]]
            sizes.append(len(best))
            found.append(ids[best])
            reached.append(row[best].astype(np.int64))
    columns = np.repeat(query_ids, sizes), np.concatenate(found), np.concatenate(reached)
    return pa.table({name: pa.array(column, pa.int64()) for name, column in zip(FOUND, columns)})


def top_inner_products(stored: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """For each of ``queries`` (vec_id, vector) the ``k`` rows of ``stored`` with the highest inner products.

    Vectors are arrays of integers of one length; other lengths than the most common one, and nulls, take no part. Returns
    query_id, rank (from 1), vec_id and score; ties go to the smaller vec_id, and a query's own vec_id is left out. Both sides
    are dealt into groups of bounded size, and every group of queries meets every group of stored vectors once.
    """
    stored = settle(stored.select("vec_id", "vector").where("vec_id is not null and vector is not null and size(vector) > 0"), "search-vectors")
    queries = settle(queries.select("vec_id", "vector").where("vec_id is not null and vector is not null and size(vector) > 0"), "search-vectors")
    widths = stored.groupBy(F.size("vector").alias("width")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "width").first()
    width, n_stored = (widths.width, widths.n) if widths else (0, 0)
    stored, queries = stored.where(F.size("vector") == width), queries.where(F.size("vector") == width)
    query_groups = max(1, -(-queries.count() // QUERIES_PER_GROUP))
    stored_groups = max(1, -(-n_stored // CANDIDATES_PER_GROUP))

    def dealt(rows: DataFrame, own: str, groups: int, other: str, others: int) -> DataFrame:
        return (rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))))

    def searched(left: pa.Table, right: pa.Table) -> pa.Table:
        if len(left) and len(right):
            return search_group(left, right, k)
        return pa.table({name: pa.array([], pa.int64()) for name in FOUND})

    found = (dealt(queries, "query_group", query_groups, "stored_group", stored_groups).groupBy("query_group", "stored_group")
             .cogroup(dealt(stored, "stored_group", stored_groups, "query_group", query_groups).groupBy("query_group", "stored_group"))
             .applyInArrow(searched, "query_id long, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
