"""Mines hard negatives: rows of another label that score almost as high for an anchor as its own label's best rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from orbis.llm.common import saved

#: Tiles are split until a side is this small.
LEAF = 32
LOWEST = np.iinfo(np.int64).min


def _leaf_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two small tiles, by way of doubles where these hold every sum exactly."""
    if float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1] < 1 << 53:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a @ b


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two int64 tiles by Strassen's seven recursive products.

    Odd sides are padded with zeros.  Additions are exact modulo 2**64, so the
    result is exact wherever it fits a long itself.
    """
    if min(*a.shape, b.shape[1]) <= LEAF:
        return _leaf_product(a, b)
    rows, columns = a.shape[0], b.shape[1]
    a = np.pad(a, [(0, n % 2) for n in a.shape])
    b = np.pad(b, [(0, n % 2) for n in b.shape])
    i, j, k = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:i, :j], a[:i, j:], a[i:, :j], a[i:, j:]
    b11, b12, b21, b22 = b[:j, :k], b[:j, k:], b[j:, :k], b[j:, k:]
    both = strassen(a11 + a22, b11 + b22)
    lower_left = strassen(a21 + a22, b11)
    upper_right = strassen(a11, b12 - b22)
    lower_first = strassen(a22, b21 - b11)
    upper_sum = strassen(a11 + a12, b22)
    down = strassen(a21 - a11, b11 + b12)
    across = strassen(a12 - a22, b21 + b22)
    product = np.empty((2 * i, 2 * k), np.int64)
    product[:i, :k] = both + lower_first - upper_sum + across
    product[:i, k:] = upper_right + upper_sum
    product[i:, :k] = lower_left + lower_first
    product[i:, k:] = both - lower_left + upper_right + down
    return product[:rows, :columns]


def _tile(group: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The ids in ascending order and the vectors in that order, as whole numbers."""
    ids = group["vec_id"].to_numpy()
    order = np.argsort(ids, kind="stable")
    vectors = group["vector"].combine_chunks()
    return ids[order], vectors.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(ids), -1)[order]


def highest(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's k highest entries as (row, column), the first column on ties; LOWEST stands for no entry."""
    scores = scores.copy()
    rows, found = np.arange(len(scores)), []
    for _ in range(min(k, scores.shape[1])):
        column = scores.argmax(axis=1)
        held = scores[rows, column] > LOWEST
        found.append((rows[held], column[held]))
        scores[rows, column] = LOWEST
    return tuple(map(np.concatenate, zip(*found))) if found else (rows[:0], rows[:0])


def below(scores: np.ndarray, upper: np.ndarray, low: int, high: int, k: int) -> tuple[np.ndarray, ...]:
    """For each row and each of its ``upper`` scores u, its k highest entries s with low * u <= high * s <= high * u.

    Returned as (row, column of ``upper``, column); the first column wins ties.
    Entries of LOWEST take no part, on either side.
    """
    known = upper > LOWEST
    most = np.where(known, upper, LOWEST).max(axis=1, initial=LOWEST)
    least = np.where(known, -(-low * upper // high), np.iinfo(np.int64).max).min(axis=1, initial=np.iinfo(np.int64).max)
    row, column = np.nonzero((scores > LOWEST) & (scores >= least[:, None]) & (scores <= most[:, None]))
    score = scores[row, column]
    order = np.lexsort((column, -score, row))
    row, column, score = row[order], column[order], score[order]
    start = np.searchsorted(row, np.arange(len(scores) + 1))
    found = []
    for i, p in zip(*np.nonzero(known)):
        own = slice(start[i], start[i + 1])
        first = np.searchsorted(-score[own], -upper[i, p])
        taken = np.arange(start[i] + first, min(start[i] + first + k, start[i + 1]))
        taken = taken[high * score[taken] >= low * upper[i, p]]
        found.append((np.full(len(taken), i), np.full(len(taken), p), column[taken]))
    return tuple(map(np.concatenate, zip(*found))) if found else (row[:0],) * 3


def mine_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                   low: int = 80, high: int = 100, rows_per_tile: int = 4096, anchors_per_tile: int = 1024) -> DataFrame:
    """Hard negatives of ``vectors`` (vec_id, label, vector of whole numbers), for the rows that ``is_anchor`` picks.

    A row's score is its inner product with the anchor; higher scores come
    first, ties by smaller vec_id.  An anchor's positives are its first
    ``positives`` other rows of the same label.  For each of them the first
    ``negatives`` rows of other labels are returned whose score is at most the
    positive's and at least low/high of it: anchor_id, positive_id, rank,
    negative_id, positive_score and negative_score.

    Rows with a null id, label or vector take no part.  Of rows that repeat an
    id one counts, the least by label and vector.  Vectors have one width; a
    shorter one counts as filled up with zeros.

    Anchors and candidates are cut into tiles of bounded size.  Every tile keeps
    its own few best rows for each anchor, and these lists are merged: first the
    positives', then, with their scores known, the windows'.
    """
    whole = vectors.where("vec_id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL")
    rows = whole.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")
    rows = saved(rows, "labelled-vectors")
    size = rows.agg(F.count("*").alias("rows"), F.count_if(is_anchor).alias("anchors"), F.max(F.size("vector")).alias("width")).first()
    n_tiles, n_anchor_tiles = -(-size["rows"] // rows_per_tile) or 1, -(-size["anchors"] // anchors_per_tile) or 1
    padding = F.array_repeat(F.lit(0.0), F.lit(size["width"] or 0) - F.size("vector"))
    rows = rows.withColumn("vector", F.concat("vector", padding))

    def dealt(part: DataFrame, own: str, n: int, other: str, n_other: int) -> DataFrame:
        """Each row in its own tile, once for every tile of the other side."""
        return part.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")) \
            .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))))

    candidates = dealt(rows, "tile", n_tiles, "anchor_tile", n_anchor_tiles)
    anchors = rows.where(is_anchor).toDF(*rows.columns)

    def find_positives(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        if not anchors.num_rows or not candidates.num_rows:
            return pa.table({c: pa.array([], pa.int64()) for c in ("anchor_id", "positive_id", "positive_score")})
        (anchor_ids, a), (ids, b) = _tile(anchors), _tile(candidates)
        scores = strassen(a, b.T)
        scores[anchor_ids[:, None] == ids] = LOWEST
        row, column = highest(scores, positives)
        return pa.table({"anchor_id": anchor_ids[row], "positive_id": ids[column], "positive_score": scores[row, column]})

    # Tiles of one label each: no other rows can be positives.
    tile = ["label", "tile", "anchor_tile"]
    own = dealt(anchors, "anchor_tile", n_anchor_tiles, "tile", n_tiles)
    found = own.groupBy(*tile).cogroup(candidates.groupBy(*tile)) \
        .applyInArrow(find_positives, "anchor_id long, positive_id long, positive_score long")
    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    found = found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= positives)
    found = found.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))

    def find_negatives(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        names = ("anchor_id", "positive_id", "negative_id", "positive_score", "negative_score")
        if not anchors.num_rows or not candidates.num_rows:
            return pa.table({c: pa.array([], pa.int64()) for c in names})
        anchors, candidates = anchors.sort_by("vec_id"), candidates.sort_by("vec_id")
        (anchor_ids, a), (ids, b) = _tile(anchors), _tile(candidates)
        scores = strassen(a, b.T)
        scores[anchors["label"].to_numpy()[:, None] == candidates["label"].to_numpy()] = LOWEST
        upper = np.full((len(anchor_ids), positives), LOWEST)
        positive_ids = np.zeros(upper.shape, np.int64)
        for i, own in enumerate(anchors["positives"].to_pylist()):
            upper[i, :len(own)] = [x["positive_score"] for x in own]
            positive_ids[i, :len(own)] = [x["positive_id"] for x in own]
        row, place, column = below(scores, upper, low, high, negatives)
        columns = (anchor_ids[row], positive_ids[row, place], ids[column], upper[row, place], scores[row, column])
        return pa.table(dict(zip(names, columns)))

    tile = ["tile", "anchor_tile"]
    own = dealt(anchors.join(found, "vec_id"), "anchor_tile", n_anchor_tiles, "tile", n_tiles)
    near = own.groupBy(*tile).cogroup(candidates.groupBy(*tile)).applyInArrow(
        find_negatives, "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives) \
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
