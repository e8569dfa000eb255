"""Joins documents whose word n-grams overlap, by chosen paths of shared n-grams."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from orbis.llm.common import groups, pair_cells, saved, slices, texts_of, word_hashes
from orbis.llm.components import components

MIX = np.uint64(0xBF58476D1CE4E5B9)
BASE = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str | None, size: int = 5) -> np.ndarray:
    """Hashes of the distinct runs of ``size`` words; of all words together if there are fewer, none without words."""
    words = (text or "").split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = word_hashes(words)
    size = min(size, len(words))
    runs = hashes[: len(words) - size + 1].copy()
    for i in range(1, size):
        runs = runs * BASE + hashes[i: len(words) - size + 1 + i]
    runs = (runs ^ (runs >> np.uint64(31))) * MIX
    return np.unique(runs ^ (runs >> np.uint64(29)))


def runs_for(recall: float, similarity: float, depth: int) -> int:
    """Runs after which a pair of that similarity met with probability ``recall``, if every path has full depth."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**depth))


def linked(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """Which sets have at least that Jaccard similarity, as a square matrix."""
    sizes = np.array([len(x) for x in sets])
    values, place = np.unique(np.concatenate(sets), return_inverse=True)
    shared = np.bincount(place, minlength=len(values)) > 1
    column = np.cumsum(shared) - 1
    row = np.repeat(np.arange(len(sets)), sizes)
    kept = shared[place]
    member = np.zeros((len(sets), int(shared.sum())), np.float32)
    member[row[kept], column[place[kept]]] = 1
    common = (member @ member.T).astype(np.float64)
    return common >= similarity * (sizes[:, None] + sizes - common) - 1e-9


def _roots(near: np.ndarray) -> np.ndarray:
    """The lowest row that each row is linked to, directly or through others."""
    near = near | near.T | np.eye(len(near), dtype=bool)
    root = np.arange(len(near))
    while True:
        lower = np.where(near, root, len(near)).min(axis=1)
        if (lower == root).all():
            return root
        root = lower


def similar_documents(docs: DataFrame, similarity: float = 0.8, size: int = 5, recall: float = 0.995,
                      depth: int = 3, bucket_rows: int = 64) -> DataFrame:
    """One row per row of ``docs``: doc_id, class_id and n_links.

    ``n_links`` counts the other documents whose sets of ``size``-word runs have
    a Jaccard similarity of at least ``similarity``; ``class_id`` is the
    smallest doc_id reached through such links.  White space does not matter,
    letter case does.  Documents without words and rows without an id have no
    links; rows that repeat an id and its text count once.

    Documents with equal sets are joined first and stand together from then on.
    A run then splits the sets by one sampled element: sets stay together when
    they share the element that a random order puts first.  Buckets of more
    than ``bucket_rows`` sets are split again by another order, up to ``depth``
    times, and every bucket left is compared exactly, large ones in pieces.  A
    similar pair survives a split with the probability of its similarity, so
    runs repeat until ``recall`` is reached even for pairs that are split at
    every depth; most buckets are small at once, and their pairs are hardly
    ever missed.  A pair counts only in the first run where it meets.
    """
    n_runs = runs_for(recall, similarity, depth)
    orders = np.random.default_rng(5).integers(0, 1 << 62, n_runs * depth, np.uint64) * np.uint64(2) + np.uint64(1)

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        for batch in slices(batches, "text"):
            rows = {"set_hash": [], "n": [], "path": []}
            for text in batch["text"].to_pylist():
                own = shingles(text, size)
                first = np.concatenate([(own * x[:, None]).min(axis=1) for x in np.array_split(orders, n_runs)]) \
                    if len(own) else np.zeros(len(orders), np.uint64)
                rows["set_hash"].append(xxhash.xxh3_64_intdigest(own.tobytes()) - (1 << 63))
                rows["n"].append(len(own))
                rows["path"].append(first.view(np.int64))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "set_hash": pa.array(rows["set_hash"], pa.int64()),
                "n": pa.array(rows["n"], pa.int32()), "path": pa.array(rows["path"], pa.list_(pa.int64()))})

    texts = texts_of(docs)
    sampled = saved(texts.mapInArrow(sample, "doc_id long, set_hash long, n int, path array<long>"), "sampled-sets")
    with_words = sampled.where("n > 0 AND doc_id IS NOT NULL")
    copies = with_words.select("doc_id", "set_hash", "n").distinct().groupBy("set_hash", "n") \
        .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
    copies = saved(copies, "equal-sets")
    sets = with_words.join(copies, (with_words["doc_id"] == copies["first_id"])
                           & (with_words["set_hash"] == copies["set_hash"])) \
        .select("first_id", "copies", "path").dropDuplicates(["first_id"])

    # Split level by level; `key` is a set's bucket in one run.
    buckets = []
    still = sets.select("first_id", "copies", F.posexplode(F.array(*[
        F.slice("path", r * depth + 1, depth) for r in range(n_runs)])).alias("run", "steps")) \
        .withColumn("key", F.col("run").cast("long"))
    for level in range(depth):
        still = saved(still.withColumn("key", F.xxhash64("key", F.col("steps")[level])), "open-sets")
        held = still.groupBy(F.col("key").alias("_key")).agg(
            F.count("*").alias("_n"), F.expr("bit_xor(xxhash64(first_id))").alias("_members")).where("_n > 1")
        still = still.join(held, still["key"] == held["_key"]).drop("_key")
        small = F.lit(level == depth - 1) | (F.col("_n") <= bucket_rows)
        buckets.append(still.where(small).drop("steps"))
        still = still.where(~small).drop("_n", "_members")
    buckets = saved(reduce(DataFrame.union, buckets), "set-buckets")
    # Runs often gather the same sets; one bucket of each membership is enough.
    once = buckets.groupBy("_n", "_members").agg(F.min("key").alias("key")).select("key")
    buckets = buckets.join(once, "key", "left_semi").drop("_n", "_members")
    every_run = F.array(*[F.max(F.when(F.col("run") == r, F.col("key"))) for r in range(n_runs)])
    seen = buckets.groupBy("first_id").agg(every_run.alias("keys"))

    cells = pair_cells(buckets.join(seen, "first_id"), "key", "first_id", piece_rows=256)
    own_text = texts.select(F.col("doc_id").alias("first_id"), "text")
    cells = cells.join(own_text, "first_id").repartition("key", "low", "high") \
        .sortWithinPartitions("key", "low", "high", "first_id")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in groups(slices(batches, "text"), ["key", "low", "high"]):
            ids, first = np.unique(cell["first_id"].to_numpy(), return_index=True)
            if len(ids) < 2:
                continue
            cell = cell.take(first)
            near = np.triu(linked([shingles(x, size) for x in cell["text"].to_pylist()], similarity), 1)
            if cell["low"][0] != cell["high"][0]:
                piece = cell["piece"].to_numpy()
                near &= piece[:, None] != piece
            i, j = np.nonzero(near)
            if not len(i):
                continue
            run = cell["run"][0].as_py()
            keys = np.array([[0 if k is None else k for k in x[:run]] for x in cell["keys"].to_pylist()]).reshape(len(ids), run)
            new = ~((keys[i] == keys[j]) & (keys[i] != 0)).any(axis=1)
            weight, links = cell["copies"].to_numpy(), np.zeros(len(ids), np.int64)
            np.add.at(links, i[new], weight[j[new]])
            np.add.at(links, j[new], weight[i[new]])
            some = near.any(axis=0) | near.any(axis=1)
            yield pa.RecordBatch.from_pydict({"node": ids[some], "n_links": links[some], "root": ids[_roots(near)][some]})

    columns = ["first_id", "copies", "run", "key", "low", "high", "piece", "keys", "text"]
    found = saved(cells.select(*columns).mapInArrow(compare, "node long, n_links long, root long"), "similar-sets")
    roots = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("node").agg(F.sum("n_links").alias("others")).join(roots, "node", "left")
    classes = copies.join(links, copies["first_id"] == links["node"], "left").select(
        "set_hash", "n", F.coalesce("root", "first_id").alias("class_id"),
        (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"))
    classes = classes.withColumnsRenamed({"set_hash": "_hash", "n": "_size"})
    same_set = (F.col("set_hash") == F.col("_hash")) & (F.col("n") == F.col("_size")) & F.col("doc_id").isNotNull()
    return sampled.join(classes, same_set, "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
