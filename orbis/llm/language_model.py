"""Scores documents with a stupid-backoff model of all other documents' word n-grams."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from orbis.llm.common import texts_of, word_hashes

MIX = np.uint64(0x94D049BB133111EB)
COUNTS = "bucket int, block int, size int, grams binary, counts binary"
SCORES = "doc_id long, n_words long, log_score double"


def _block_grams(texts: list[str | None], order: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Where each text's words begin, and for n = 1 to ``order`` the hash of the n-gram that ends at each word.

    An n-gram never reaches back over the start of its text: there the hash is 0.
    """
    hashes = [word_hashes((x or "").lower().split()) for x in texts]
    bounds = np.cumsum([0, *map(len, hashes)])
    words = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
    place = np.arange(len(words)) - np.repeat(bounds[:-1], np.diff(bounds))
    grams = [words | np.uint64(1)]
    for n in range(1, order):
        longer = np.zeros(len(words), np.uint64)
        longer[1:] = (grams[-1][:-1] * MIX) ^ words[1:]
        longer = ((longer ^ (longer >> np.uint64(32))) * MIX) | np.uint64(1)
        longer[place < n] = 0
        grams.append(longer)
    return bounds, grams


def backoff_scores(texts: list[str | None], elsewhere: list[np.ndarray], n_words: int, order: int,
                   discount: float = 0.4) -> list[tuple[int, float]]:
    """Each text's number of words and its sum of log scores.

    ``elsewhere`` has, for each n, the counts beyond these texts of their
    distinct n-grams, in the order of the hashes; ``n_words`` counts the words
    of the whole corpus.
    """
    bounds, grams = _block_grams(texts, order)
    indexed = []
    for own, count in zip(grams, elsewhere):
        values, place, total = np.unique(own, return_inverse=True, return_counts=True)
        total[len(values) - len(count):] += count  # the hash 0 of places without an n-gram comes first
        indexed.append((place, total))
    scores = []
    for start, end in zip(bounds, bounds[1:]):
        rest = max(1, n_words - (end - start))
        score = context = None
        for n, (place, total) in enumerate(indexed):
            _, inverse, mine = np.unique(place[start:end], return_inverse=True, return_counts=True)
            others = total[place[start:end]] - mine[inverse]
            if score is None:
                score = np.where(others > 0, others, discount) / rest
            else:
                held = others[n:] > 0
                score[n:] = np.where(held, others[n:] / np.maximum(context[n - 1:-1], 1), discount * score[n:])
            context = others
        scores.append((int(end - start), float(np.log(score).sum())))
    return scores


def _packed(hashes: np.ndarray) -> bytes:
    """Ascending hashes as gaps, with equal places of all gaps together, so that leading zeros compress."""
    return np.diff(hashes, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    gaps = np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()
    return np.cumsum(gaps, dtype=np.uint64)


def score_documents(docs: DataFrame, order: int = 3, block_bytes: int = 16 << 20) -> DataFrame:
    """How likely every document's words are after one another in all other documents.

    Returns doc_id, n_words and log_score, the sum over the words of the log of
    their stupid-backoff score: the share of the longest known context's
    occurrences that this word follows, times 0.4 for each word of context
    given up.  A document's own words are taken out of the counts, so a text
    that stands alone does not explain itself; copies do explain each other.
    Words are lower-case runs between white space.  Null and empty texts score
    0 with 0 words.  Every row is scored, repeated rows too.

    Documents are dealt into blocks.  Each block counts its n-grams and sends
    them to the count tables, which are partitioned by n-gram hash.  There the
    counts of all blocks are joined, and every block gets back how often the
    others hold each of its n-grams.  A block then looks up its documents'
    n-grams and sums their scores.
    """
    texts = texts_of(docs)
    words = F.size(F.array_remove(F.split(F.translate("text", "\n\t\r", "   "), " "), ""))
    size = texts.agg(F.sum(F.octet_length("text")).alias("bytes"),
                     F.sum(F.when(F.col("text").isNotNull(), words)).alias("words")).first()
    n_blocks = -(-(size["bytes"] or 0) // block_bytes) or 1
    blocks = texts.withColumn("block", F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(n_blocks)).cast("int"))

    def count(block: pa.Table) -> pa.Table:
        number, rows = block["block"][0].as_py(), []
        for n, grams in enumerate(_block_grams(block["text"].to_pylist(), order)[1]):
            values, counts = np.unique(grams[grams > 0], return_counts=True)
            buckets = ((values >> np.uint64(32)) * np.uint64(n_blocks) >> np.uint64(32)).astype(np.int64)
            edges = np.searchsorted(buckets, np.arange(n_blocks + 1))
            rows += [{"bucket": b, "block": number, "size": n, "grams": _packed(values[i:j]),
                      "counts": counts[i:j].astype(np.uint32).tobytes()}
                     for b, (i, j) in enumerate(zip(edges, edges[1:])) if i < j]
        return pa.Table.from_pylist(rows, _schema())

    def join_counts(bucket: pa.Table) -> pa.Table:
        rows = bucket.to_pylist()
        for n in range(order):
            own = [x for x in rows if x["size"] == n]
            if not own:
                continue
            counts = [np.frombuffer(x["counts"], np.uint32) for x in own]
            _, place = np.unique(np.concatenate([_unpacked(x["grams"]) for x in own]), return_inverse=True)
            joined = np.concatenate(counts).astype(np.int64)
            others = np.bincount(place, joined).astype(np.int64)[place] - joined
            for x, part in zip(own, np.split(others, np.cumsum([len(c) for c in counts])[:-1])):
                x["grams"], x["counts"] = None, part.tobytes()
        return pa.Table.from_pylist(rows, _schema())

    corpus_words = size["words"] or 0

    def score(block: pa.Table, found: pa.Table) -> pa.Table:
        found = sorted(found.to_pylist(), key=lambda x: x["bucket"])
        elsewhere = [np.frombuffer(b"".join(x["counts"] for x in found if x["size"] == n), np.int64) for n in range(order)]
        scores = backoff_scores(block["text"].to_pylist(), elsewhere, corpus_words, order)
        return pa.table({"doc_id": block["doc_id"], "n_words": pa.array([x[0] for x in scores], pa.int64()),
                         "log_score": pa.array([x[1] for x in scores], pa.float64())})

    counted = blocks.groupBy("block").applyInArrow(count, COUNTS)
    joined = counted.groupBy("bucket").applyInArrow(join_counts, COUNTS)
    return blocks.groupBy("block").cogroup(joined.groupBy("block")).applyInArrow(score, SCORES)


def _schema() -> pa.Schema:
    return pa.schema([("bucket", pa.int32()), ("block", pa.int32()), ("size", pa.int32()),
                      ("grams", pa.binary()), ("counts", pa.binary())])
