"""Finds passages of test items in documents through a positional index, word for word or nearly so."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from orbis.llm.word_index import Block, every_batch, index_documents, item_batches

MATCHES = """row long, doc_id long, n_words long, spans array<struct<start: long, end: long>>,
    items array<string>, near_items array<string>"""


def windows_of(words: np.ndarray, width: int) -> np.ndarray:
    """Each run of ``width`` consecutive words; a shorter item is one run."""
    return np.lib.stride_tricks.sliding_window_view(words, min(width, len(words)))


def find_windows(block: Block, windows: np.ndarray, slack: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where windows of equal width stand in the block, as (window, first position, exact).

    The positions of a window's rarest word, moved back by the word's place in
    the window, are the possible beginnings.  The other words follow from rare
    to frequent, and each keeps only the beginnings at which it stands in its
    place, or up to ``slack`` words beside it.  ``exact`` says that no word was
    beside its place.
    """
    width = windows.shape[1]
    terms, where = np.unique(windows, return_inverse=True)
    places = block.find(terms)[where.reshape(windows.shape)]
    whole = np.flatnonzero((places >= 0).all(axis=1))
    places = places[whole]
    from_rare = np.argsort(block.count[places], axis=1, kind="stable")
    rows = np.arange(len(whole))
    # One sorted list of all postings of the block's words, to look a word up at a position.
    postings = np.repeat(np.arange(len(block.term)) << 32, block.count) + block.position
    start, window = block.postings(places[rows, from_rare[:, 0]])
    doc = np.searchsorted(block.doc_ends, start, side="right")
    doc_end = block.doc_ends[doc]
    doc_start = doc_end - block.lengths[doc]
    start = start - from_rare[window, 0]
    exact = (start >= doc_start) & (start + width <= doc_end)
    if not slack:
        start, window, doc_start, doc_end, exact = (x[exact] for x in (start, window, doc_start, doc_end, exact))
    for nth in range(1, width):
        place = from_rare[window, nth]
        word = places[window, place] << 32
        wanted = word + start + place
        at = np.searchsorted(postings, np.maximum(wanted - slack, word + doc_start))
        found = postings[np.minimum(at, len(postings) - 1)]
        kept = (found >= wanted - slack) & (found <= wanted + slack) & (found < word + doc_end)
        if slack:
            here = np.searchsorted(postings, wanted)
            exact &= postings[np.minimum(here, len(postings) - 1)] == wanted
        start, window, doc_start, doc_end, exact = (x[kept] for x in (start, window, doc_start, doc_end, exact))
    return whole[window], np.maximum(start, doc_start), exact


def _covered(starts: np.ndarray, widths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The stretches that spans cover together, as starts and ends; spans that only touch stay apart."""
    order = np.argsort(starts, kind="stable")
    start, end = starts[order], np.maximum.accumulate((starts + widths)[order])
    first = np.concatenate([[True], start[1:] >= end[:-1]])[:len(start)]
    last = np.concatenate([first[1:], [True]])[:len(start)]
    return start[first], end[last]


def match_block(block: Block, items: list[dict], width: int, slack: int) -> list[dict]:
    """One row per document of the block: the stretches of words that windows of the items cover, and the items' ids."""
    by_width: dict[int, list[tuple[int, np.ndarray]]] = {}
    for i, item in enumerate(items):
        windows = windows_of(np.frombuffer(item["words"], np.uint64), width)
        by_width.setdefault(windows.shape[1], []).append((i, windows))
    found = [(np.zeros(0, np.int64),) * 3 + (np.zeros(0, bool),)]
    for n, members in by_width.items():
        owner = np.repeat([i for i, _ in members], [len(w) for _, w in members])
        window, start, exact = find_windows(block, np.concatenate([w for _, w in members]), slack)
        found.append((owner[window], start, np.full(len(start), n), exact))
    owner, start, widths, exact = map(np.concatenate, zip(*found))
    doc_of = lambda position: np.searchsorted(block.doc_ends, position, side="right")
    spans, exact_items, near_items = {}, {}, {}
    for a, b in zip(*_covered(start[exact], widths[exact])):
        doc = doc_of(a)
        begin = block.doc_ends[doc] - block.lengths[doc]
        spans.setdefault(doc, []).append({"start": a - begin, "end": b - begin})
    for held, which in ((exact_items, exact), (near_items, ~exact)):
        for doc, i in np.unique(np.stack([doc_of(start[which]), owner[which]]), axis=1).T:
            held.setdefault(doc, []).append(items[i]["item_id"])
    return [{"row": row, "doc_id": doc_id, "n_words": n, "spans": spans.get(i, []), "items": exact_items.get(i, []),
             "near_items": near_items.get(i, [])}
            for i, (row, doc_id, n) in enumerate(zip(block.rows.tolist(), block.doc_ids.to_pylist(), block.lengths.tolist()))]


def _length_covered(spans: Column) -> Column:
    """How many places lie in at least one span."""
    start = F.struct(F.lit(0).cast("long").alias("sum"), F.lit(0).cast("long").alias("upto"))
    return F.aggregate(F.array_sort(spans), start, lambda held, span: F.struct(
        (held["sum"] + F.greatest(F.lit(0), span["end"] - F.greatest(span["start"], held["upto"]))).alias("sum"),
        F.greatest(held["upto"], span["end"]).alias("upto")), lambda held: held["sum"])


def find_items(docs: DataFrame, items: DataFrame, width: int = 10, slack: int = 2) -> DataFrame:
    """Per row of ``docs`` the items (item_id, text) of which a window of ``width`` consecutive words stands in it.

    Returns doc_id, n_words, n_hit (its words inside any such passage), spans
    (where they are, as word positions), items, and near_items: those of which
    a window stands there with its words up to ``slack`` places from where they
    belong, seen from the rarest, but none exactly.  Items shorter than ``width`` are one window.

    Every row of ``docs`` is returned, repeated rows and rows without an id too;
    null and empty texts have no words.  Items without words or without an id
    take no part, and rows that repeat an id count as one item.
    """
    schema = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("n_words", pa.int64()),
                        ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                        ("items", pa.list_(pa.string())), ("near_items", pa.list_(pa.string()))])

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                rows = match_block(Block(batch, i), batch["items"][i].as_py() or [], width, slack)
                yield pa.RecordBatch.from_pylist(rows, schema)

    found = every_batch(index_documents(docs), item_batches(items)).mapInArrow(match, MATCHES)
    together = {c: F.flatten(F.collect_list(c)).alias(c) for c in ("spans", "items", "near_items")}
    found = found.groupBy("row", "doc_id", "n_words").agg(*together.values())
    exact = F.array_sort(F.array_distinct("items"))
    return found.select("doc_id", "n_words", _length_covered(F.col("spans")).alias("n_hit"), "spans", exact.alias("items"),
                        F.array_sort(F.array_except("near_items", "items")).alias("near_items"))
