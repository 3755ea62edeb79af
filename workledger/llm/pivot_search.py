"""Exact search for the vectors with the greatest inner product.

A table of distances from every vector to many pivots is made once.  By the
triangle inequality the greatest difference of two rows of that table is a
lower bound on the distance of two vectors, and with their lengths an upper
bound on their inner product.  Each query evaluates candidates in the order of
that bound and stops as soon as no bound reaches its k-th best score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workledger.llm.texts import sample_rows
from workledger.session import materialize

PIVOTS = 32
CANDIDATES_AT_ONCE = 8_192
QUERIES_AT_ONCE = 1_024
FIRST = 64  # candidates that a query evaluates at first; each further step takes twice as many


def whole_numbers(embedding: Column, scale: int = 256) -> Column:
    """Each component as floor(scale * x); null if one is null or not finite, or there is none."""
    numbers = F.transform(embedding, lambda x: F.floor(x.cast("double") * scale))
    usable = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable & (F.size(embedding) > 0), numbers)


def _matrix(column: pa.ChunkedArray, dtype) -> np.ndarray:
    flat = column.combine_chunks()
    flat = flat.chunk(0) if isinstance(flat, pa.ChunkedArray) else flat
    return flat.flatten().to_numpy(zero_copy_only=False).astype(dtype).reshape(len(flat), -1)


def _with_pivot_table(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Adds ``distances``, those to all pivots."""

    @F.pandas_udf("array<double>")
    def distances(rows):
        x = np.stack(rows).astype(float)
        squares = (x**2).sum(axis=1)[:, None] - 2 * x @ pivots.T + (pivots**2).sum(axis=1)
        return rows.__class__(list(np.sqrt(np.maximum(squares, 0))))

    return vectors.withColumn("distances", distances("vector"))


def search_block(queries: tuple, candidates: tuple, k: int) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """For each query its place and the ids and scores of its k best candidates; ids break ties.

    Both sides are ids, vectors and pivot distances.
    """
    q_ids, q, q_far = queries
    ids, x, far = candidates
    q_square, square = (q**2).sum(axis=1), (x**2).sum(axis=1)
    found = []
    for i in range(len(q_ids)):
        apart = np.zeros(len(ids))
        for pivot in range(far.shape[1]):
            np.maximum(apart, np.abs(far[:, pivot] - q_far[i, pivot]), out=apart)
        bound = (q_square[i] + square - apart**2) / 2
        bound += 1e-6 * (q_square[i] + square) + 1e-6  # distances are rounded
        order = np.argsort(-bound)
        best_ids, best = np.zeros(0, np.int64), np.zeros(0)
        at, step = 0, FIRST
        while at < len(order) and (len(best) < k or bound[order[at]] >= best[-1]):
            chosen = order[at : at + step]
            chosen_ids = ids[chosen]
            own = chosen_ids != q_ids[i]
            best_ids, best = np.append(best_ids, chosen_ids[own]), np.append(best, (x[chosen] @ q[i])[own])
            first = np.lexsort((best_ids, -best))[:k]
            best_ids, best = best_ids[first], best[first]
            at, step = at + step, 2 * step
        found.append((i, best_ids, best))
    return found


def search(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the k best candidates of each query.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers whose
    inner products are below 2**53; rows where either is null take no part.
    ``is_query`` picks the queries, and every other vector is a candidate.
    Vectors are only compared with those of the same length.  If an id occurs
    repeatedly, its least vector counts.  Equal scores are ranked by id.

    Queries and candidates are cut into blocks of bounded size by a hash, and
    each task compares one block of either kind.
    """
    spark = vectors.sparkSession
    vectors = vectors.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull())
    vectors = vectors.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    parts = []
    vectors = materialize(vectors.withColumn("width", F.size("vector")), "vectors")
    for row in vectors.groupBy("width").count().orderBy("width").collect():
        parts.append(_search_width(vectors.where(F.col("width") == row["width"]), row["count"], is_query, k))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    none = spark.createDataFrame([], "query_id long, vec_id long, score long")
    found = none
    for part in parts:
        found = found.union(part)
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _search_width(vectors: DataFrame, count: int, is_query: Column, k: int) -> DataFrame:
    pivots = np.array([r["vector"] for r in sample_rows(vectors, "vec_id", PIVOTS).collect()], float)
    table = _with_pivot_table(vectors, pivots)
    blocks = -(-count // CANDIDATES_AT_ONCE)
    queries = vectors.where(is_query)
    query_blocks = max(1, -(-queries.count() // QUERIES_AT_ONCE))
    number = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = table.where(is_query).withColumn("q", number(query_blocks)).withColumn("c", each(blocks))
    right = table.withColumn("c", number(blocks)).withColumn("q", each(query_blocks))

    def compare(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        if not len(queries) or not len(candidates):
            return pa.table({n: pa.array([], pa.int64()) for n in ("query_id", "vec_id", "score")})
        sides = [(t["vec_id"].to_numpy(), _matrix(t["vector"], float), _matrix(t["distances"], float)) for t in (queries, candidates)]
        found = search_block(*sides, k)
        return pa.table(
            {
                "query_id": pa.array(np.concatenate([np.full(len(ids), sides[0][0][i]) for i, ids, _ in found]), pa.int64()),
                "vec_id": pa.array(np.concatenate([ids for _, ids, _ in found]), pa.int64()),
                "score": pa.array(np.concatenate([s for _, _, s in found]).astype(np.int64), pa.int64()),
            }
        )

    return left.groupBy("q", "c").cogroup(right.groupBy("q", "c")).applyInArrow(compare, "query_id long, vec_id long, score long")
