"""Packing: neighbours come from the whole corpus."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from orbis.llm.packing import Closest, Index, pack_documents
from orbis.llm.tokens import default_tokenizer


def test_similar_documents_share_a_shard(spark):
    # Made-up texts: 40 subjects with words of their own, 10 documents each, every one opened by its own word.
    rng = np.random.default_rng(5)
    words = ["".join(rng.choice(list("abcdefghijklmnoprstuvw"), 7)) for _ in range(40 * 60)]
    rows = [(i, f"{i} " + " ".join(rng.choice(words[i % 40 * 60:i % 40 * 60 + 60], 50))) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")

    packed = pack_documents(docs, default_tokenizer(), window=512, shard_tokens=10_000).cache()
    assert packed.agg(F.sum("length")).first()[0] == packed.where("start = 0").agg(F.sum("doc_tokens")).first()[0]
    assert packed.where("start = 0").count() == 400
    shards = packed.select((F.col("doc_id") % 40).alias("subject"), F.shiftright("sequence_id", 32).alias("shard")).distinct()
    assert shards.select("shard").distinct().count() > 4
    # Only a subject that stands where two shards meet may lie in both.
    assert shards.count() < 40 + shards.select("shard").distinct().count()


def brute_force(docs: list[np.ndarray], idf: np.ndarray, mean_length: float) -> np.ndarray:
    """BM25 of every document (column) for all distinct ids of every document (row)."""
    counts = np.stack([np.bincount(x, minlength=len(idf)) for x in docs]).astype(float)
    norm = 1.2 * (0.25 + 0.75 * counts.sum(axis=1) / mean_length)
    return (counts > 0) @ (idf * counts * 2.2 / (counts + norm[:, None])).T


def some_documents() -> tuple[list[np.ndarray], np.ndarray, float]:
    rng = np.random.default_rng(6)
    docs = [np.minimum(rng.zipf(1.3, rng.integers(40, 300)), 999) for _ in range(120)]
    held = np.stack([np.bincount(x, minlength=1000) for x in docs]).astype(bool).sum(axis=0)
    return docs, np.log1p((len(docs) - held + 0.5) / (held + 0.5)), float(np.mean([len(x) for x in docs]))


def test_best_neighbours_in_all_blocks_are_found():
    docs, idf, mean_length = some_documents()
    scores = brute_force(docs, idf, mean_length)
    np.fill_diagonal(scores, 0)
    blocks = []
    for rows in (np.arange(50), np.arange(50, 120)):
        index = Index([docs[i] for i in rows], idf, mean_length)
        blocks.append((rows, np.repeat(np.arange(1000), np.diff(index.bounds)), index.doc, index.weight))
    for rows, term, doc, _ in blocks:
        closest = Closest(rows, term, doc, idf < 2, 16)
        for other in blocks:
            closest.add(*other, step=20)
        assert np.allclose(closest.score, -np.sort(-scores[rows], axis=1)[:, :16], rtol=1e-4)
        assert np.allclose(closest.score, np.take_along_axis(scores[rows], closest.other, axis=1), rtol=1e-4)


def test_neighbours_count_every_id_of_a_long_document():
    docs, idf, mean_length = some_documents()
    scores = brute_force(docs, idf, mean_length)
    index, unused = Index(docs, idf, mean_length), np.ones(len(docs), bool)
    for doc in range(len(docs)):
        unused[doc] = False
        others = np.delete(scores[doc], doc)
        assert np.allclose(scores[doc][index.neighbours(doc, unused)], np.sort(others)[-16:], rtol=1e-4)
        unused[doc] = True
