"""SimHash fingerprints of documents, and the search for fingerprints within a Hamming radius."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window, functions as F

from orbis.llm.common import pair_cells, saved, slices, texts_of

BITS = 128
COMPARED = """doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string,
    near_edited double, near_next double"""


def fingerprint(text: str) -> bytes:
    """128 bits: every distinct word votes on each bit with its length as weight.

    Long words say more about a text than short ones.  A text without words
    has the all-zero fingerprint.
    """
    import xxhash

    words = list(set(text.lower().split()))
    if not words:
        return bytes(BITS // 8)
    hashes = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, words)), np.uint8)
    signs = np.unpackbits(hashes).reshape(-1, BITS).astype(np.float32) * 2 - 1
    weights = np.fromiter(map(len, words), np.float32)
    return np.packbits(weights @ signs > 0).tobytes()


def likeness(a: bytes, b: bytes) -> float:
    """The share of equal bits."""
    return 1 - (int.from_bytes(a) ^ int.from_bytes(b)).bit_count() / BITS


def _compared(doc_id: int | None, text: str, own: bytes, following: str, next_own: bytes) -> dict:
    quarter = len(text) // 4
    edited = text[:len(text) - quarter] + following[:quarter]
    changed = fingerprint(edited)
    return {
        "doc_id": doc_id, "n_chars": len(text),
        "edited_sha256": hashlib.sha256(edited.encode("utf-8", "replace")).hexdigest(),
        "fingerprint": own.hex(), "edited_fingerprint": changed.hex(),
        "near_edited": likeness(own, changed), "near_next": likeness(own, next_own),
    }


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Each document's fingerprint beside those of an edited copy and of the next document.

    In the copy, the last quarter of the characters gives way to as many from
    the start of the next document by doc_id; the last document is followed by
    the first.  Null texts count as empty, null ids come first, and rows that
    share an id are ordered by their text.

    Documents are sorted into ranges.  Each range's first and last text are
    written out beside the results, and the few texts between ranges are
    compared in a second step.
    """
    ends = "part int, edge int, text string"

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held = TaskContext.get().partitionId(), None
        schema = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
                            ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()),
                            ("near_edited", pa.float64()), ("near_next", pa.float64()),
                            ("part", pa.int32()), ("edge", pa.int32()), ("text", pa.string())])
        for batch in slices(batches, "text"):
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                own = fingerprint(text)
                if held is None:
                    rows.append({"part": part, "edge": 0, "text": text})
                else:
                    rows.append(_compared(*held, text, own))
                held = doc_id, text, own
            yield pa.RecordBatch.from_pylist(rows, schema)
        if held:
            yield pa.RecordBatch.from_pylist([{"doc_id": held[0], "part": part, "edge": 1, "text": held[1]}], schema)

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows = [_compared(x["doc_id"], x["text"], fingerprint(x["text"]), x["following"], fingerprint(x["following"]))
                    for x in batch.to_pylist()]
            yield pa.RecordBatch.from_pylist(rows, pa.schema([
                ("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
                ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()),
                ("near_edited", pa.float64()), ("near_next", pa.float64())]))

    texts = texts_of(docs).fillna("", "text")
    texts = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    found = saved(texts.mapInArrow(compare, f"{COMPARED}, {ends}"), "compared-texts")
    # Two rows per range: the text that opens it and the one that closes it.
    order = Window.orderBy("part", "edge")
    first = F.first("text").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    edges = found.where("edge IS NOT NULL").withColumn("following", F.coalesce(F.lead("text").over(order), first))
    closed = edges.where("edge = 1").select("doc_id", "text", "following").mapInArrow(close, COMPARED)
    return found.where("edge IS NULL").drop("part", "edge", "text").union(closed)


def _table_masks(blocks: int, radius: int) -> list[int]:
    """Bits that each table matches on: every choice of ``blocks - radius`` blocks.

    Fingerprints within the radius differ in at most ``radius`` blocks, so some
    table sees none of their differences.
    """
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(parts, blocks - radius)]


def count_within(prints: DataFrame, radius: int = 6, blocks: int = 7) -> DataFrame:
    """For each distinct ``fingerprint`` of ``prints``, the rows whose fingerprint differs in at most ``radius`` bits.

    Returns fingerprint and n_within, which counts every row with a close or
    equal fingerprint, the row itself included.  Null fingerprints take no part.

    Equal fingerprints are counted first.  Each table holds the distinct ones
    under some of their blocks; those that agree there are compared, each pair
    only in the first table where it agrees, and only sums leave a task.
    """
    masks = _table_masks(blocks, radius)
    words = [(np.uint64(m >> 64), np.uint64(m & ((1 << 64) - 1))) for m in masks]

    def half(start: int) -> Column:
        return F.conv(F.substring("fingerprint", start, 16), 16, -10).cast("long")

    def masked(column: str, side: int) -> Column:
        return F.col(column).bitwiseAND(F.get(F.array(*[F.lit(int(w[side].view(np.int64))) for w in words]), F.col("table")))

    distinct = prints.where("fingerprint IS NOT NULL").groupBy("fingerprint").agg(F.count("*").alias("n"))
    distinct = saved(distinct.withColumns({"a": half(1), "b": half(17)}), "distinct-fingerprints")
    entries = distinct.select("a", "b", "n", F.explode(F.sequence(F.lit(0), F.lit(len(words) - 1))).alias("table"))
    entries = entries.withColumn("key", F.xxhash64("table", masked("a", 0), masked("b", 1)))
    cells = pair_cells(entries, "key", "a", piece_rows=512)
    cells = cells.repartition("key", "low", "high").sortWithinPartitions("key", "low", "high")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [x for x in batches if x.num_rows]
        if not rows:
            return
        whole = pa.Table.from_batches(rows)
        get = lambda name: whole[name].to_numpy()
        a, b, n = get("a").view(np.uint64), get("b").view(np.uint64), get("n")
        key, low, high, piece, table = map(get, ("key", "low", "high", "piece", "table"))
        near = np.zeros(len(a), np.int64)
        left = np.arange(len(a))
        for step in range(1, len(a)):
            left = left[left + step < len(a)]
            right = left + step
            met = (key[left] == key[right]) & (low[left] == low[right]) & (high[left] == high[right])
            left = left[met]
            if not len(left):
                break
            right = left + step
            dealt = (low[left] == high[left]) | (piece[left] != piece[right])
            x, y = a[left] ^ a[right], b[left] ^ b[right]
            close = dealt & (np.bitwise_count(x) + np.bitwise_count(y) <= radius)
            i, j, x, y = left[close], right[close], x[close], y[close]
            new = np.ones(len(i), bool)
            for t, (u, v) in enumerate(words[:-1]):
                new &= ~((t < table[i]) & (x & u == 0) & (y & v == 0))
            np.add.at(near, i[new], n[j[new]])
            np.add.at(near, j[new], n[i[new]])
        some = near > 0
        yield pa.RecordBatch.from_pydict({"a": a[some].view(np.int64), "b": b[some].view(np.int64), "near": near[some]})

    near = cells.select("a", "b", "n", "key", "low", "high", "piece", "table") \
        .mapInArrow(compare, "a long, b long, near long").groupBy("a", "b").agg(F.sum("near").alias("near"))
    return distinct.join(near, ["a", "b"], "left") \
        .select("fingerprint", (F.col("n") + F.coalesce("near", F.lit(0))).alias("n_within"))
