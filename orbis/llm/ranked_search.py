"""Ranks all documents for each item by a whole-number BM25 score, with an exact dual-tree search."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from orbis.llm.common import saved
from orbis.llm.word_index import Block, every_batch, index_documents, item_batches

FOUND = "item long, item_id string, doc_id long, score long"
LEAF_ROWS = 16


class Tree:
    """Rows in a fixed order, in leaves of LEAF_ROWS; every node holds the maxima of its rows, coordinate by coordinate.

    Two nodes of a level form one of the next, up to a single root.
    """

    def __init__(self, rows: np.ndarray):
        # Rows with the same strongest coordinate stand together, which keeps the maxima of a node low.
        self.order = np.argsort(rows.argmax(axis=1), kind="stable")
        self.rows = rows[self.order]
        self.levels = [np.maximum.reduceat(self.rows, np.arange(0, len(rows), LEAF_ROWS))]
        while len(self.levels[-1]) > 1:
            below = self.levels[-1]
            self.levels.append(np.maximum.reduceat(below, np.arange(0, len(below), 2)))

    def children(self, level: int, node: int) -> list[tuple[int, int]]:
        return [(level - 1, x) for x in (2 * node, 2 * node + 1) if x < len(self.levels[level - 1])]

    def places(self, level: int, node: int) -> slice:
        size = LEAF_ROWS << level
        return slice(node * size, (node + 1) * size)


class Ranking:
    """The k best documents of each item among all that were searched, equal scores by ascending id."""

    def __init__(self, n_items: int, k: int):
        self.k = k
        self.score = np.zeros((n_items, k), np.int64)
        self.doc_id = np.full((n_items, k), np.iinfo(np.int64).max)

    def add(self, item: int, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        scores, doc_ids = np.append(self.score[item], scores), np.append(self.doc_id[item], doc_ids)
        best = np.lexsort((doc_ids, -scores))[:self.k]
        self.score[item], self.doc_id[item] = scores[best], doc_ids[best]

    def search(self, items: Tree, docs: Tree, doc_ids: np.ndarray) -> None:
        """Adds the documents, whose ids are given in the order of the tree's rows.

        Pairs of an item node and a document node are visited by falling bound,
        the product of their maxima.  A pair goes, with all rows below it, when
        its bound is under the weakest k-th score of the node's items.
        """
        def bound(i: tuple[int, int], d: tuple[int, int]) -> float:
            return float(items.levels[i[0]][i[1]] @ docs.levels[d[0]][d[1]])

        top = (len(items.levels) - 1, 0), (len(docs.levels) - 1, 0)
        waiting = [(-bound(*top), *top)]
        while waiting:
            most, i, d = heapq.heappop(waiting)
            own = items.order[items.places(*i)]
            if -most < max(1, self.score[own, -1].min()):
                continue
            if i[0] or d[0]:
                pairs = [(x, d) for x in items.children(*i)] if i[0] > d[0] else [(i, x) for x in docs.children(*d)]
                for pair in pairs:
                    heapq.heappush(waiting, (-bound(*pair), *pair))
                continue
            rows = docs.places(*d)
            scores = (docs.rows[rows] @ items.rows[items.places(*i)].T).astype(np.int64)
            better = scores >= np.maximum(1, self.score[own, -1])
            for column in np.flatnonzero(better.any(axis=0)):
                held = better[:, column]
                self.add(own[column], doc_ids[rows][held], scores[held, column])


class ItemBatch:
    """The items of one batch as weighted counts of the batch's distinct words."""

    def __init__(self, items: list[dict], terms: list[dict], n_docs: int):
        self.terms = np.array([x["term"] for x in terms], np.int64).view(np.uint64)
        holders = np.array([x["holders"] for x in terms])
        weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * holders + 1)))
        order = np.argsort(self.terms)
        self.terms, weights = self.terms[order], weights[order]
        rows = np.zeros((len(items), len(self.terms)))
        for row, item in zip(rows, items):
            words = np.frombuffer(item["words"], np.uint64)
            at = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
            np.add.at(row, at[self.terms[at] == words], 1)
        self.tree = Tree(rows * weights)


def _document_rows(block: Block, terms: np.ndarray, n_docs: int, n_words: int,
                   cells: int = 2_000_000) -> Iterator[tuple[slice, np.ndarray]]:
    """What each word adds to each document's score, before its weight, for so many documents at a time."""
    places = block.find(terms)
    held = np.flatnonzero(places >= 0)
    position, owner = block.postings(places[held])
    doc = np.searchsorted(block.doc_ends, position, side="right")
    length = 100 - 75 + 75 * block.lengths * n_docs // max(1, n_words)
    step = max(1, cells // len(terms))
    for first in range(0, len(block.lengths), step):
        part = slice(first, min(first + step, len(block.lengths)))
        inside = (doc >= part.start) & (doc < part.stop)
        size = (part.stop - part.start, len(terms))
        count = np.bincount((doc[inside] - part.start) * size[1] + held[owner[inside]], minlength=size[0] * size[1])
        rows, at = np.zeros(len(count)), np.flatnonzero(count)
        rows[at] = 1_000_000_000 * count[at] // (1000 * count[at] + 8 * length[part][at // size[1]])
        yield part, rows.reshape(size)


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The k documents with the highest scores above 0 for each item (item_id, text): item_id, rank, doc_id, score.

    A word's weight is floor(1000 ln((2 N + 2) / (2 df + 1))), where N documents
    have words and df of them hold the word.  A document in which it stands tf
    times gains weight * (10**9 tf div (1000 tf + 8 m)) for each time the item
    names it; m is 25 + (75 n N div L) for a document of n words, with L words
    in all documents.  Equal scores rank by ascending doc_id.

    Rows that repeat a document rank beside each other.  Documents without an id
    count in N, L and df but are not returned.  Null and empty texts have no
    words.  Items that repeat an id with another text are ranked apart; items
    without an id take no part.  Scores are exact below 2**53.
    """
    index = index_documents(docs)
    size = index.agg(F.sum("n_docs").alias("docs"), F.sum("n_words").alias("words")).first()
    n_docs, n_words = size["docs"] or 0, size["words"] or 0
    batches = item_batches(items)

    def count_holders(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in rows:
            for i in range(batch.num_rows):
                number = batch["batch"][i].as_py()
                if number not in held:
                    words = [np.frombuffer(x["words"], np.uint64) for x in batch["items"][i].as_py()]
                    terms = np.unique(np.concatenate(words))
                    held[number] = terms, np.zeros(len(terms), np.int64)
                terms, total = held[number]
                own = np.frombuffer(batch["term"][i].as_buffer(), np.uint64)
                holders = np.frombuffer(batch["holders"][i].as_buffer(), np.uint32)
                _, here, there = np.intersect1d(terms, own, assume_unique=True, return_indices=True)
                total[here] += holders[there]
        for number, (terms, total) in held.items():
            yield pa.RecordBatch.from_pydict({"batch": pa.repeat(pa.scalar(number, pa.int32()), len(terms)),
                                              "term": terms.view(np.int64), "holders": total})

    terms = every_batch(index.select("term", "holders"), batches).where("items IS NOT NULL")
    holders = terms.mapInArrow(count_holders, "batch int, term long, holders long")
    holders = holders.groupBy("batch", "term").agg(F.sum("holders").alias("holders")) \
        .groupBy("batch").agg(F.collect_list(F.struct("term", "holders")).alias("terms"))

    def search(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rankings: dict[int, tuple[Ranking, list[str]]] = {}
        number = asked = None
        for batch in rows:
            for i in range(batch.num_rows):
                if number != batch["batch"][i].as_py():
                    number, listed = batch["batch"][i].as_py(), batch["items"][i].as_py()
                    asked = ItemBatch(listed, batch["terms"][i].as_py(), n_docs)
                    rankings.setdefault(number, (Ranking(len(listed), k), [x["item_id"] for x in listed]))
                block = Block(batch, i)
                known = block.doc_ids.is_valid().to_numpy(zero_copy_only=False)
                ids = block.doc_ids.fill_null(0).to_numpy()
                for part, values in _document_rows(block, asked.terms, n_docs, n_words):
                    if known[part].any():
                        tree = Tree(values[known[part]])
                        rankings[number][0].search(asked.tree, tree, ids[part][known[part]][tree.order])
        for number, (ranking, item_ids) in rankings.items():
            item, place = np.nonzero(ranking.score > 0)
            yield pa.RecordBatch.from_pydict({
                "item": (number << 32) + item, "item_id": pa.array([item_ids[x] for x in item], pa.string()),
                "doc_id": ranking.doc_id[item, place], "score": ranking.score[item, place]})

    weighted = saved(batches.join(holders, "batch"), "weighted-items")
    pairs = every_batch(index.where("n_words > 0"), weighted).where("items IS NOT NULL")
    found = pairs.mapInArrow(search, FOUND)
    best = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k) \
        .select(F.col("item_id").cast(items.schema["item_id"].dataType), "rank", "doc_id", "score")
