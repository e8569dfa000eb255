"""Packs documents into training sequences beside their closest neighbours by BM25."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from orbis.llm.common import saved, slices, texts_of
from orbis.llm.components import components
from orbis.llm.tokens import encoder

ENCODED = "row long, doc_id long, n_tokens long, ids binary"
BLOCKS = "block int, rows binary, term binary, doc binary, weight binary"
LINKS = "a long, b long, score float"
PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


class Index:
    """A BM25 inverted index of one shard: for each token id, the documents that hold it and what it adds to them."""

    def __init__(self, docs: list[np.ndarray], idf: np.ndarray, mean_length: float, k1: float = 1.2, b: float = 0.75):
        lengths = np.array([len(x) for x in docs])
        small = np.uint32 if len(idf) * len(docs) < 1 << 32 else np.int64
        pair = np.concatenate(docs).astype(small) * small(len(docs)) + np.repeat(np.arange(len(docs), dtype=small), lengths)
        pair, count = np.unique(pair, return_counts=True)
        term, self.doc = np.divmod(pair, small(len(docs)))
        norm = k1 * (1 - b + b * lengths / mean_length)
        self.weight = (idf[term] * count * (k1 + 1) / (count + norm[self.doc])).astype(np.float32)
        self.bounds = np.searchsorted(term, np.arange(len(idf) + 1))
        self.docs = docs

    def neighbours(self, doc: int, unused: np.ndarray, most: int = 16) -> list[int]:
        """The best unused documents by all distinct ids of the document, the closest last."""
        rows = [slice(self.bounds[t], self.bounds[t + 1]) for t in np.unique(self.docs[doc])]
        score = np.bincount(np.concatenate([self.doc[r] for r in rows]),
                            np.concatenate([self.weight[r] for r in rows]), len(unused)) * unused
        best = np.argpartition(-score, most)[:most] if len(score) > most else np.arange(len(score))
        best = best[np.lexsort((-best, score[best]))]
        return best[score[best] > 0].tolist()


def window_seeds(rows: np.ndarray, share: float) -> np.ndarray:
    """Marks about ``share`` of the rows, by a hash of their numbers, as the first documents of windows."""
    mixed = rows.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return ((mixed ^ (mixed >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(11)) < share * (1 << 53)


def pack_shard(docs: list[np.ndarray], idf: np.ndarray, mean_length: float, window: int,
               seeds: np.ndarray | None = None) -> Iterator[tuple[int, ...]]:
    """The pieces of a shard's documents as (document, start, length, sequence, offset).

    A window's first document is its seed, and the seed's neighbours fill it in
    falling order of score.  The last one is cut where the window ends; its
    rest is the next window's seed.  Without neighbours, the next unused
    document follows, those marked in ``seeds`` first.  Only the shard's last
    window can stay short.
    """
    index = Index(docs, idf, mean_length)
    unused = np.ones(len(docs), bool)
    waiting: list[int] = []
    upcoming = iter(range(len(docs)) if seeds is None else np.argsort(~seeds, kind="stable").tolist())
    seed, sequence, offset = -1, 0, 0
    while True:
        doc = -1
        if seed >= 0:
            waiting = waiting or index.neighbours(seed, unused)
            doc = waiting.pop() if waiting else -1
        if doc < 0:
            doc = next((x for x in upcoming if unused[x]), -1)
        if doc < 0:
            return
        unused[doc] = False
        seed = doc if seed < 0 else seed
        start = 0
        while start < len(docs[doc]):
            length = min(window - offset, len(docs[doc]) - start)
            yield doc, start, length, sequence, offset
            start, offset = start + length, offset + length
            if offset == window:
                sequence, offset, waiting = sequence + 1, 0, []
                seed = doc if start < len(docs[doc]) else -1


class Closest:
    """The best neighbours of some of one block's documents among all blocks seen so far.

    Scores count every token id of a document.  Ids in ``frequent`` are
    multiplied as a matrix, which is faster where many documents hold them.
    """

    def __init__(self, rows: np.ndarray, term: np.ndarray, doc: np.ndarray, frequent: np.ndarray, most: int,
                 share: float = 1.0):
        asked = window_seeds(rows, share)
        own = asked[doc]
        term, doc, rows = term[own], (np.cumsum(asked) - 1)[doc[own]], rows[asked]
        self.rows, self.frequent, self.most = rows, frequent, most
        order = np.argsort(doc, kind="stable")
        self.term, self.bounds = term[order], np.searchsorted(doc[order], np.arange(len(rows) + 1))
        self.place = np.full(len(frequent), -1)
        self.place[frequent] = np.arange(frequent.sum())
        self.score = np.zeros((len(rows), most), np.float32)
        self.other = np.full((len(rows), most), -1, np.int64)

    def add(self, rows: np.ndarray, term: np.ndarray, doc: np.ndarray, weight: np.ndarray, step: int = 256) -> None:
        """Compares with another block, whose entries are sorted by token id."""
        often = self.frequent[term]
        matrix = np.zeros((self.frequent.sum(), len(rows)), np.float32)
        matrix[self.place[term[often]], doc[often]] = weight[often]
        term, doc, weight = term[~often], doc[~often], weight[~often]
        edges = np.searchsorted(term, np.arange(len(self.frequent) + 1))
        for at in range(0, len(self.rows), step):
            own = [self.term[a:b] for a, b in zip(self.bounds[at:at + step], self.bounds[at + 1:at + step + 1])]
            held = np.zeros((len(own), len(matrix)), np.float32)
            for i, terms in enumerate(own):
                held[i, self.place[terms[self.frequent[terms]]]] = 1
            for i, (terms, score) in enumerate(zip(own, held @ matrix), at):
                terms = terms[~self.frequent[terms]]
                spans = [slice(a, b) for a, b in zip(edges[terms].tolist(), edges[terms + 1].tolist()) if a < b]
                if spans:
                    score += np.bincount(np.concatenate([doc[x] for x in spans]),
                                         np.concatenate([weight[x] for x in spans]), len(rows))
                better = np.flatnonzero(score > self.score[i].min())
                better = better[rows[better] != self.rows[i]]
                if len(better) > self.most:
                    better = better[np.argpartition(-score[better], self.most)[:self.most]]
                scores = np.concatenate([self.score[i], score[better]])
                best = np.argsort(-scores, kind="stable")[:self.most]
                self.score[i], self.other[i] = scores[best], np.concatenate([self.other[i], rows[better]])[best]

    def links(self) -> pa.RecordBatch:
        found = self.other >= 0
        return pa.RecordBatch.from_pydict({"a": np.repeat(self.rows, found.sum(axis=1)), "b": self.other[found],
                                           "score": self.score[found]})


def closest_documents(encoded: DataFrame, idf: np.ndarray, frequent: np.ndarray, mean_length: float, tokens: int,
                      most: int = 16, block_tokens: int = 2_000_000, share: float = 1.0) -> DataFrame:
    """The ``most`` best neighbours by BM25 of each window seed among all other rows: a, b and score.

    ``share`` says how many of the rows are seeds; by default all of them are.
    Every block of documents meets the index of every block, so the work grows
    with the square of the corpus.  Blocks are read again for each meeting and
    never copied to disk for it.
    """
    n_blocks = -(-tokens // block_tokens) or 1

    def index(block: pa.Table) -> pa.Table:
        made = Index([np.frombuffer(x, "<u4") for x in block["ids"].to_pylist()], idf, mean_length)
        term = np.repeat(np.arange(len(idf), dtype=np.uint32), np.diff(made.bounds))
        return pa.table({"block": pa.array([block["block"][0].as_py()], pa.int32()),
                         "rows": [block["row"].to_numpy().tobytes()], "term": [term.tobytes()],
                         "doc": [made.doc.astype(np.uint32).tobytes()], "weight": [made.weight.tobytes()]})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = held = None
        for batch in batches:
            for i in range(batch.num_rows):
                get = lambda name, kind: np.frombuffer(batch[name][i].as_buffer(), kind)
                if block != batch["block"][i].as_py():
                    if held:
                        yield held.links()
                    block = batch["block"][i].as_py()
                    held = Closest(get("rows", np.int64), get("term", np.uint32), get("doc", np.uint32), frequent, most,
                                   share)
                held.add(get("_rows", np.int64), get("_term", np.uint32), get("_doc", np.uint32), get("_weight", np.float32))
        if held:
            yield held.links()

    blocks = encoded.withColumn("block", F.pmod(F.xxhash64("row"), F.lit(n_blocks)).cast("int"))
    blocks = saved(blocks.groupBy("block").applyInArrow(index, BLOCKS), "document-index")
    others = blocks.select(*[F.col(c).alias(f"_{c}") for c in ("rows", "term", "doc", "weight")])
    pairs = blocks.drop("weight").repartition(n_blocks) \
        .crossJoin(others.repartition(-(-n_blocks // 8)).hint("shuffle_replicate_nl"))
    best = F.slice(F.sort_array(F.collect_list(F.struct("score", "b")), asc=False), 1, most)
    return pairs.mapInArrow(compare, LINKS).groupBy("a").agg(best.alias("best")) \
        .select("a", F.inline("best")).select("a", "b", "score")


def linked_order(rows: DataFrame, links: DataFrame, n_shards: int) -> DataFrame:
    """For each ``row`` a sortable ``path`` that puts linked rows side by side.

    Every group joins the one it has its strongest link to, at first each row by
    itself, until there are no more groups than shards or no links between them.
    The path names a row's groups from the largest down.
    """
    paths = rows.select("row", F.array("row").alias("path"))
    links = saved(links.union(links.select("b", "a", "score")), "document-links")
    while links.take(1):
        joined = saved(components(links.groupBy("a").agg(F.max_by("b", F.struct("score", "b")).alias("b"))), "joined-groups")
        group = F.coalesce("root", F.col("path")[0])
        paths = saved(paths.join(joined, F.col("path")[0] == F.col("node"), "left")
                      .select("row", F.concat(F.array(group), "path").alias("path")), "document-paths")
        if paths.select(F.col("path")[0]).distinct().count() <= n_shards:
            break
        for end in ("a", "b"):
            links = links.join(joined, F.col(end) == F.col("node"), "left") \
                .withColumn(end, F.coalesce("root", end)).drop("node", "root")
        links = saved(links.where("a <> b").groupBy("a", "b").agg(F.max("score").alias("score")), "document-links")
    return paths


def pack_documents(docs: DataFrame, tokenizer: str, window: int = 2048, end_id: int = 1,
                   shard_tokens: int = 2_000_000) -> DataFrame:
    """Packs the ids of all texts (null: empty), each closed by ``end_id``, into sequences of ``window`` ids.

    Returns one row per piece of a document: doc_id, start (its place in the
    document), length, doc_tokens, sequence_id, offset (its place in the
    sequence) and ids (little-endian unsigned 32-bit integers).  Every row of
    ``docs`` is packed, repeated rows and rows without an id too.

    As many documents as there are windows are chosen as seeds, and each seed is
    compared with all other documents.  Those linked as best neighbours are
    brought together and then cut into shards of about ``shard_tokens`` ids.
    Each shard has its own inverted index and is packed by itself; the term
    weights come from all documents.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for batch in slices(batches, "text"):
            ids = encoder(tokenizer).encode(batch["text"].to_pylist(), end_id)
            yield pa.RecordBatch.from_pydict({
                "row": pa.array(range(row, row + len(ids)), pa.int64()), "doc_id": batch["doc_id"],
                "n_tokens": pa.array([len(x) // 4 for x in ids], pa.int64()), "ids": pa.array(ids, pa.binary())})
            row += len(ids)

    vocabulary = encoder(tokenizer).tokenizer.get_vocab_size()
    vocabulary = max(vocabulary, end_id + 1)

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(vocabulary, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                ids = [np.frombuffer(x, "<u4") for x in batch["ids"].slice(at, 64).to_pylist()]
                present = np.zeros((len(ids), vocabulary), bool)
                present[np.repeat(np.arange(len(ids)), [len(x) for x in ids]), np.concatenate(ids)] = True
                held += present.sum(axis=0)
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_pydict({"token": pa.array(some, pa.int64()), "docs": pa.array(held[some], pa.int64())})

    encoded = saved(texts_of(docs).mapInArrow(encode, ENCODED), "encoded-documents")
    size = encoded.agg(F.count("*").alias("docs"), F.coalesce(F.sum("n_tokens"), F.lit(0)).alias("tokens")).first()
    mean_length = size["tokens"] / max(1, size["docs"])
    # As many rows as the tokenizer has ids, however large the corpus.
    found = encoded.select("ids").mapInArrow(frequencies, "token long, docs long") \
        .groupBy("token").agg(F.sum("docs").alias("docs")).toPandas()
    holders = np.zeros(vocabulary)
    holders[found["token"]] = found["docs"]
    idf = np.log1p((size["docs"] - holders + 0.5) / (holders + 0.5))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = [x for x in batches if x.num_rows]
        if not shard:
            return
        shard = pa.Table.from_batches(shard)
        raw, doc_ids = shard["ids"].to_pylist(), shard["doc_id"].to_pylist()
        ids = [np.frombuffer(x, "<u4") for x in raw]
        pieces = list(pack_shard(ids, idf, mean_length, window, window_seeds(shard["row"].to_numpy(), share)))
        first_sequence = TaskContext.get().partitionId() << 32
        for at in range(0, len(pieces), 2000):
            doc, start, length, sequence, offset = map(list, zip(*pieces[at:at + 2000]))
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array([doc_ids[d] for d in doc], pa.int64()),
                "start": pa.array(start, pa.int64()), "length": pa.array(length, pa.int64()),
                "doc_tokens": pa.array([len(ids[d]) for d in doc], pa.int64()),
                "sequence_id": pa.array([first_sequence + s for s in sequence], pa.int64()),
                "offset": pa.array(offset, pa.int64()),
                "ids": pa.array([raw[d][4 * s:4 * (s + n)] for d, s, n in zip(doc, start, length)], pa.binary())})

    share = min(1.0, mean_length / window)
    n_shards = -(-size["tokens"] // shard_tokens) or 1
    if n_shards > 1:
        links = closest_documents(encoded, idf, holders > size["docs"] / 16, mean_length, size["tokens"], share=share)
        encoded = encoded.join(linked_order(encoded, links, n_shards), "row")
    else:
        encoded = encoded.withColumn("path", F.array("row"))
    shards = encoded.repartitionByRange(n_shards, "path").sortWithinPartitions("path")
    return shards.select("row", "doc_id", "ids").mapInArrow(pack, PIECES)
