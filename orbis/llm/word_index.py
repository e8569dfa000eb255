"""A positional inverted index of texts, cut into blocks of neighbouring documents.

A word is a run of digits, letters and characters beyond ASCII; A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from orbis.llm.common import saved, slices, texts_of

#: The lower-case form of each byte of a word; 0 for a byte between words.
FOLDED = np.zeros(256, np.uint8)
for _first, _last in ((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF)):
    FOLDED[_first:_last + 1] = np.arange(_first, _last + 1)
FOLDED[0x41:0x5B] = FOLDED[0x61:0x7B]
#: Odd base of the polynomial that hashes a word from its bytes, and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
BLOCKS = """rows binary, doc_ids array<long>, lengths binary, n_docs long, n_words long,
    term binary, count binary, holders binary, position binary"""


def hashed_words(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hashes of all words of the texts, one text after the other, and each text's number of words.

    All texts are worked on at once, as one array of bytes.  Different words
    get the same hash about once in 2**64 pairs.
    """
    raw = np.frombuffer(b" ".join(x or b"" for x in texts), np.uint8)
    folded = FOLDED[raw]
    edges = np.flatnonzero(np.diff(folded != 0, prepend=False, append=False))
    start, end = edges[::2], edges[1::2]
    powers = np.full(len(raw), BASE, np.uint64)
    powers[:1] = 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(folded * np.cumprod(powers), dtype=np.uint64)])
    powers[1:] = INVERSE
    hashes = (sums[end] - sums[start]) * np.cumprod(powers)[start]
    text_ends = np.cumsum([len(x or b"") + 1 for x in texts])
    return hashes, np.diff(np.searchsorted(start, text_ends), prepend=0)


def index_documents(docs: DataFrame, block_bytes: int = 2 << 20) -> DataFrame:
    """The positions of every word of every text, written as one row per block of about ``block_bytes`` of text.

    A row holds arrays, most of them as bytes: per document a number that no
    other document has (``rows``), its doc_id and its length in words; per
    distinct word its hash (``term``, ascending), its ``count`` and how many
    documents hold it (``holders``); and the ``position`` list of each word in
    turn, counted over the whole block.  Null texts have no words.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for batch in slices(batches, "text", block_bytes):
            hashes, lengths = hashed_words(batch["text"].cast(pa.binary()).to_pylist())
            order = np.argsort(hashes, kind="stable")
            term, first, count = np.unique(hashes[order], return_index=True, return_counts=True)
            doc = np.repeat(np.arange(len(lengths)), lengths)[order]
            begins = np.diff(doc, prepend=-1) != 0
            begins[first] = True
            holders = np.add.reduceat(begins, first, dtype=np.uint32) if len(first) else np.zeros(0, np.uint32)
            arrays = {"rows": np.arange(row, row + len(lengths)), "doc_ids": batch["doc_id"].to_pylist(),
                      "lengths": lengths.astype(np.int64), "n_docs": np.count_nonzero(lengths), "n_words": len(hashes),
                      "term": term, "count": count.astype(np.uint32), "holders": holders, "position": order.astype(np.uint32)}
            row += len(lengths)
            yield pa.RecordBatch.from_pydict(
                {k: [v.tobytes() if isinstance(v, np.ndarray) else v] for k, v in arrays.items()})

    return saved(texts_of(docs).mapInArrow(index, BLOCKS), "word-index")


class Block:
    """One row of the index as arrays."""

    def __init__(self, batch: pa.RecordBatch, i: int):
        def read(name: str, kind: type) -> np.ndarray:
            return np.frombuffer(batch[name][i].as_buffer(), kind)

        self.rows, self.lengths = read("rows", np.int64), read("lengths", np.int64)
        self.doc_ids = batch["doc_ids"][i].values
        self.term, self.count, self.position = read("term", np.uint64), read("count", np.uint32), read("position", np.uint32)
        self.first = np.concatenate([[0], np.cumsum(self.count, dtype=np.int64)])
        self.doc_ends = np.cumsum(self.lengths)

    def find(self, terms: np.ndarray) -> np.ndarray:
        """The place of each hash among the block's words, -1 where it is missing."""
        at = np.searchsorted(self.term, terms)
        at[at == len(self.term)] = 0
        return np.where(self.term[at] == terms, at, -1) if len(self.term) else np.full(len(terms), -1)

    def postings(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All positions of the words at ``places``, and for each the word's index in ``places``."""
        count = self.count[places].astype(np.int64)
        owner = np.repeat(np.arange(len(places)), count)
        step = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
        return self.position[self.first[places][owner] + step].astype(np.int64), owner


def item_batches(items: DataFrame, words_per_batch: int = 8192) -> DataFrame:
    """The distinct rows of ``items`` (item_id, text) with words, in batches of about so many words: batch, items.

    ``items`` lists item_id (as text) and words, the hashes in order, as bytes.
    Items without an id are left out.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 2 << 20):
            hashes, lengths = hashed_words(batch["text"].cast(pa.binary()).to_pylist())
            words = [x.tobytes() for x in np.split(hashes, np.cumsum(lengths)[:-1])]
            yield pa.RecordBatch.from_pydict({"item_id": batch["item_id"], "words": pa.array(words, pa.binary())})

    distinct = items.where("item_id IS NOT NULL").select(F.col("item_id").cast("string"), "text").distinct()
    hashed = distinct.mapInArrow(read, "item_id string, words binary").where("length(words) > 0")
    hashed = saved(hashed, "hashed-items")
    total = hashed.agg(F.coalesce(F.sum(F.length("words")) / 8, F.lit(0))).first()[0]
    n_batches = int(total // words_per_batch) + 1
    batch = F.pmod(F.xxhash64("item_id", "words"), F.lit(n_batches)).cast("int")
    grouped = hashed.groupBy(batch.alias("batch")).agg(F.array_sort(F.collect_list(F.struct("item_id", "words"))).alias("items"))
    return saved(grouped, "item-batches")


def every_batch(blocks: DataFrame, batches: DataFrame) -> DataFrame:
    """Each block of documents beside each batch of items (null if there are none).

    ``batches`` is to be a written table: Spark then knows its size, sends it
    along with the tasks if it is small enough, and otherwise moves blocks and
    batches to where they meet.
    """
    numbers = F.sequence(F.lit(0), F.lit(batches.agg(F.max("batch")).first()[0] or 0))
    return blocks.withColumn("batch", F.explode(numbers)).join(batches, "batch", "left")
