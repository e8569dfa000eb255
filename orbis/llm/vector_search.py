"""Exact search for the highest integer inner products, with block bounds."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

FOUND = "query_id long, vec_id long, score long"


def scaled_vector(column: str, scale: int = 256) -> Column:
    """Each component as floor(scale * x); null if the vector or a component is null or not finite."""
    parts = F.transform(column, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    bad = F.exists(column, lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double")) == float("inf")))
    return F.when(~F.coalesce(bad, F.lit(True)), parts)


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of equal width; shorter vectors are filled up with zeros."""
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(int)
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def _dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of integer-valued rows, kept within the range of a long."""
    largest = float(np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1])
    if largest < 1 << 24:
        return (a.astype(np.float32) @ b.astype(np.float32).T).astype(np.int64)
    if largest < 1 << 53:
        return (a @ b.T).astype(np.int64)
    whole = np.vectorize(int, otypes=[object])
    exact = whole(a).dot(whole(b).T) if a.shape[1] else np.zeros((len(a), len(b)))
    return np.clip(exact, -(1 << 63), (1 << 63) - 1).astype(np.int64)


def _best(query: np.ndarray, vec_id: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Positions of each query's k highest scores, ties to the smaller id; sorted by query."""
    order = np.lexsort((vec_id, ~score, query))
    sorted_query = query[order]
    first = np.searchsorted(sorted_query, sorted_query, side="left")
    return order[np.arange(len(order)) - first < k]


def search_blocks(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                  k: int, block_rows: int = 256) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's k best vectors as (query position, vec_id, score).

    The vectors are ordered so that those with the same strongest component
    stand together, and cut into blocks.  A block's bound for a query sums, over
    the components, the most that any of its vectors can add.  Each query
    visits its blocks by falling bound and stops when the bound is below its
    k-th score, since no vector beyond can enter its result.
    """
    strongest = np.abs(vectors).argmax(axis=1) if vectors.size else np.zeros(len(ids), int)
    order = np.lexsort((ids, strongest))
    ids, vectors = ids[order], vectors[order]
    starts = np.arange(0, len(ids), block_rows)
    highest, lowest = np.maximum.reduceat(vectors, starts), np.minimum.reduceat(vectors, starts)
    bounds = np.maximum(queries, 0) @ highest.T + np.minimum(queries, 0) @ lowest.T
    bounds += np.abs(bounds) * 1e-9 + 1  # never below the exact bound
    visits = np.argsort(-bounds, axis=1, kind="stable")

    found_q = np.zeros(0, int)
    found_id = found_score = np.zeros(0, np.int64)
    kth = np.full(len(queries), -np.inf)
    open_queries = np.arange(len(queries))
    for turn in range(len(starts)):
        block = visits[open_queries, turn]
        still = bounds[open_queries, block] >= kth[open_queries]
        open_queries, block = open_queries[still], block[still]
        if not len(open_queries):
            break
        new = [(found_q, found_id, found_score)]
        for b in np.unique(block):
            own = open_queries[block == b]
            rows = slice(starts[b], starts[b] + block_rows)
            scores = _dot(queries[own], vectors[rows])
            i, j = np.nonzero((scores >= kth[own][:, None]) & (ids[rows] != query_ids[own][:, None]))
            new.append((own[i], ids[rows][j], scores[i, j]))
        found_q, found_id, found_score = map(np.concatenate, zip(*new))
        best = _best(found_q, found_id, found_score, k)
        found_q, found_id, found_score = found_q[best], found_id[best], found_score[best]
        counts = np.bincount(found_q, minlength=len(queries))
        full = np.flatnonzero(counts >= k)
        kth[full] = found_score[np.cumsum(counts)[full] - 1]
    return found_q, found_id, found_score


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5,
                       vectors_per_cell: int = 8192, queries_per_cell: int = 4096) -> DataFrame:
    """For each row of ``queries``, the k rows of ``vectors`` with the highest inner product.

    Both have ``vec_id`` and ``vector`` (whole numbers as doubles); null vectors
    take no part, vectors of another width count as filled up with zeros.  A
    query never finds its own id; ties go to the smaller id; repeated rows count
    once.  Returns query_id, rank (from 1), vec_id and score.

    Vectors and queries are cut into pieces of bounded size, and every piece of
    one side meets every piece of the other in a task of its own.
    """
    vectors = vectors.where(F.col("vector").isNotNull()).select("vec_id", "vector")
    queries = queries.where(F.col("vector").isNotNull()).select("vec_id", "vector")
    size = vectors.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("width")).first()
    widest = queries.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("width")).first()
    width = max(size["width"] or 0, widest["width"] or 0)
    v_pieces, q_pieces = -(-size["n"] // vectors_per_cell) or 1, -(-widest["n"] // queries_per_cell) or 1

    def piece(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    left = vectors.withColumn("v_piece", piece(v_pieces)).withColumn("q_piece", every(q_pieces))
    right = queries.withColumn("q_piece", piece(q_pieces)).withColumn("v_piece", every(v_pieces))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        ids, queries_of = left["vec_id"].to_numpy(), right["vec_id"].to_numpy()
        if not len(ids) or not len(queries_of):
            return pa.table({x: pa.array([], pa.int64()) for x in ("query_id", "vec_id", "score")})
        rows, asked = np.unique(ids, return_index=True)[1], np.unique(queries_of, return_index=True)[1]
        vectors_in, queries_in = _matrix(left["vector"], width)[rows], _matrix(right["vector"], width)[asked]
        q, found, score = search_blocks(ids[rows], vectors_in, queries_of[asked], queries_in, k)
        return pa.table({"query_id": queries_of[asked][q], "vec_id": found, "score": score})

    cell = ["v_piece", "q_piece"]
    found = left.groupBy(*cell).cogroup(right.groupBy(*cell)).applyInArrow(search, FOUND)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")
