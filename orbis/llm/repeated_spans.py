"""Removes runs of sentences that already stand in another document or earlier in the same one."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from orbis.llm.common import saved, slices, texts_of

#: White space between words: blank, tab and line marks.  Any other character belongs to a word.
WORD = re.compile(r"[^ \t-\r]+")
SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: A sentence ends with a line or after a word with one of these last.
SENTENCE_MARKS = np.isin(np.arange(256), list(b".!?"))
#: Where a sentence of more than LONG_SENTENCE words is cut too, so that one long sentence can form a run.
CLAUSE_MARKS = np.isin(np.arange(256), list(b",;:"))
LONG_SENTENCE = 16
#: A clause of more than LONG_SENTENCE words is cut at least once in so many words.
CUT_WORDS = 8
#: Odd base of the polynomial that hashes words and runs, and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
SPANS = "doc_id long, span_hash long, n_words int, start int, end int, again boolean"


def _stretch_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each stretch of the values, the same wherever the stretch stands."""
    powers = np.full(len(values) + 1, BASE, np.uint64)
    powers[0] = 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * np.cumprod(powers)[:-1], dtype=np.uint64)])
    powers[1:] = INVERSE
    return (sums[end] - sums[start]) * np.cumprod(powers)[start]


def _lengths(ends: np.ndarray) -> np.ndarray:
    """For each word, how many words its piece has; ``ends`` marks the last word of each piece."""
    last = np.flatnonzero(ends)
    return np.repeat(np.diff(last, prepend=-1), np.diff(last, prepend=-1))


def _content_cuts(hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Marks, in long pieces, the word with the smallest hash of every CUT_WORDS in a row.

    A cut depends on the words around it alone, so a passage is cut alike wherever it stands.
    """
    cuts = np.zeros(len(hashes), bool)
    if len(hashes) < CUT_WORDS:
        return cuts
    piece = np.cumsum(ends) - ends
    first = np.flatnonzero((piece[:-CUT_WORDS + 1] == piece[CUT_WORDS - 1:])
                           & (_lengths(ends)[:-CUT_WORDS + 1] > LONG_SENTENCE))
    windows = np.lib.stride_tricks.sliding_window_view(hashes, CUT_WORDS)[first, ::-1]
    cuts[first + CUT_WORDS - 1 - windows.argmin(axis=1)] = True
    return cuts


def sentence_spans(texts: list[bytes], sentences: int, words: int) -> tuple[np.ndarray, ...]:
    """The runs of all texts as (text, hash, number of words, first word, end), words counted from the text's first.

    A run is the shortest one of at least ``sentences`` consecutive sentences
    and ``words`` words that begins or that ends at a sentence.  Taking both
    covers a repeated passage up to its last sentence.  The clauses of a long
    sentence count as sentences, and so do the pieces of a long clause: every
    repeated passage of over 50 words holds a whole run.

    All texts are worked on at once, as one array of bytes.
    """
    raw = np.frombuffer(b"\n".join(texts), np.uint8)
    edges = np.flatnonzero(np.diff(~SPACE[raw], prepend=False, append=False))
    start, end = edges[::2], edges[1::2]
    if not len(start):
        return (np.zeros(0, np.int64),) * 5
    hashes = _stretch_hashes(raw.astype(np.uint64), start, end)
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(INVERSE)
    lines = np.cumsum(raw == 0x0A)
    ends = SENTENCE_MARKS[raw[end - 1]]
    ends[:-1] |= lines[start[1:]] > lines[end[:-1] - 1]
    ends[-1] = True
    ends |= CLAUSE_MARKS[raw[end - 1]] & (_lengths(ends) > LONG_SENTENCE)
    ends |= _content_cuts(hashes, ends)

    text_of = np.searchsorted(np.cumsum([len(x) + 1 for x in texts]), start, side="right")
    before = np.concatenate([[0], np.flatnonzero(ends) + 1])  # words before each sentence, and in all
    text = text_of[before[:-1]]
    first = np.arange(len(text))
    after = np.maximum(np.searchsorted(before, before[:-1] + words), first + sentences)
    begin = np.minimum(np.searchsorted(before, before[1:] - words, side="right") - 1, first + 1 - sentences)
    inside = after <= np.searchsorted(text, text, side="right")
    ending = begin >= np.searchsorted(text, text, side="left")
    pairs = np.concatenate([np.stack([first, after])[:, inside], np.stack([begin, first + 1])[:, ending]], axis=1)
    low, high = np.divmod(np.unique(pairs[0] * (len(text) + 1) + pairs[1]), len(text) + 1)
    run_start, run_end = before[low], before[high]
    text_start = np.searchsorted(text_of, text[low])
    return (text[low], _stretch_hashes(hashes, run_start, run_end).view(np.int64), run_end - run_start,
            run_start - text_start, run_end - text_start)


def without_spans(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the words that any span (first word, end) covers, and without the space after them."""
    starts = [m.start() for m in WORD.finditer(text)] + [len(text)]
    starts[0] = 0
    kept, at = [], 0
    for start, end in sorted(spans):
        if start > at:
            kept.append(text[starts[at]:starts[start]])
        at = max(at, end)
    return "".join([*kept, text[starts[at]:]])


def remove_repeated_spans(docs: DataFrame, sentences: int = 2, words: int = 12) -> DataFrame:
    """``docs`` with ``text`` freed of repeated runs of sentences, and ``n_removed``, the characters taken out.

    Every run of several consecutive sentences is hashed, with white space
    evened out, and the runs of all documents are joined on hash and length.
    The run in the document with the smallest doc_id stays, and there the
    earliest; sentences under any other are removed.  Null texts stay null,
    texts of fewer sentences or words stay as they are, and so do documents
    without an id.  Rows that repeat an id count as one document.  An existing
    ``n_removed`` column is replaced.
    """
    docs = docs.drop("n_removed")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 2 << 20):
            text, span_hash, n_words, start, end = sentence_spans(
                batch["text"].cast(pa.binary()).to_pylist(), sentences, words)
            doc_id = batch["doc_id"].to_numpy()[text]
            order = np.lexsort((start, span_hash, doc_id))
            again = np.zeros(len(order), bool)
            again[order[1:]] = (np.diff(span_hash[order]) == 0) & (np.diff(doc_id[order]) == 0)
            columns = [doc_id, span_hash, n_words, start, end, again]
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.bool_()]
            yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(columns, kinds)],
                                             ["doc_id", "span_hash", "n_words", "start", "end", "again"])

    present = texts_of(docs).where("doc_id IS NOT NULL AND text IS NOT NULL")
    spans = present.mapInArrow(find, SPANS)
    # Runs that a document repeats itself need no join; `again` marks them, and one of each hash takes part below.
    key = ["span_hash", "n_words"]
    shared = spans.groupBy(*key).agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"),
                                     F.max("again").alias("any_again"))
    # Written out, so that the join can split a passage that very many documents share.
    shared = saved(shared.where("first_doc < last_doc OR any_again").select(*key, "first_doc"), "shared-runs")
    repeated = spans.join(shared, key).where("doc_id > first_doc OR again")
    repeated = repeated.groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("_spans"))

    @F.pandas_udf("string")
    def clean(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([None if s is None else without_spans(t, [(x["start"], x["end"]) for x in s])
                          for t, s in zip(texts, spans)], dtype=object)

    repeated = repeated.withColumnRenamed("doc_id", "_id")
    joined = docs.join(repeated, docs["doc_id"] == repeated["_id"], "left")
    cleaned = clean(F.when(F.col("_spans").isNotNull(), F.col("text")), F.col("_spans"))
    joined = joined.withColumn("_clean", F.coalesce(cleaned, F.col("text")))
    removed = F.coalesce(F.length("text") - F.length("_clean"), F.lit(0)).alias("n_removed")
    return joined.select(*[F.col("_clean").alias(c) if c == "text" else docs[c] for c in docs.columns], removed)
