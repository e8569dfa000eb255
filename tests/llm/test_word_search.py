"""Passages of test items in documents, and documents ranked for test items, against searches word by word."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from orbis.llm import decontamination, ranked_search, word_index
from tests.llm.rows import documents, no_documents, odd_documents, prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def hits(doc: list[str], item: list[str], width: int = 10) -> set[int]:
    """The document's word positions inside a window of the item."""
    n = min(width, len(item))
    windows = {tuple(item[i:i + n]) for i in range(len(item) - n + 1)} if n else set()
    return {i + j for i in range(len(doc) - n + 1) if tuple(doc[i:i + n]) in windows for j in range(n)}


def test_words_are_hashed_alike_wherever_they_stand():
    texts = ["Éa b-C dE9", None, "", "de9 É! c", "  ß"]
    hashes, lengths = word_index.hashed_words([None if x is None else x.encode() for x in texts])
    assert lengths.tolist() == [4, 0, 0, 3, 1]
    known = [w for x in texts for w in words(x)]
    assert len(hashes) == len(known) == 8
    assert {(a == b) == (x == y) for a, x in zip(hashes, known) for b, y in zip(hashes, known)} == {True}
    assert word_index.hashed_words([])[0].tolist() == []


def test_passages_are_found_word_for_word(spark):
    item_texts = [prose(s, 30, vocabulary=12) for s in range(12)] + ["W1X1 w2x2", "", None, "the", prose(99, 10)]
    texts = [prose(100 + s, 200, vocabulary=12) for s in range(8)]
    texts += [f"{prose(7, 40)} {x}? {x[:60]} {prose(8, 20)}" for x in item_texts if x]
    texts += [" ".join(item_texts[0].split()[5:15]), " ".join(item_texts[0].split()[5:14])]
    # Two documents that only together hold a passage.
    texts += [" ".join(item_texts[1].split()[:6]), " ".join(item_texts[1].split()[6:])]
    items = spark.createDataFrame([(i, x) for i, x in enumerate(item_texts)] + [(3, item_texts[4]), (None, "w3x3")],
                                  "item_id long, text string")
    docs = documents(spark, texts).repartition(3).union(odd_documents(spark).select("doc_id", "text", "lang", "source", "n_chars"))
    known = [(r.doc_id, r.text) for r in docs.collect()]
    expected = []
    listed = [(r.item_id, words(r.text)) for r in items.collect() if r.item_id is not None]
    for doc_id, text in known:
        doc = words(text)
        found = [(str(i), hits(doc, item)) for i, item in listed]
        expected.append((doc_id, len(doc), len(set().union(*[h for _, h in found])), sorted({i for i, h in found if h})))
    got = [(r.doc_id, r.n_words, r.n_hit, r["items"]) for r in decontamination.find_items(docs, items).collect()]
    key = lambda r: (r[0] is None, r[0] or 0, *r[1:])
    assert sorted(got, key=key) == sorted(expected, key=key)
    assert any(r[2] for r in got) and any(not r[2] for r in got)


def test_near_passages_allow_shifted_words(spark):
    item = "a b c d e f g h i j"
    texts = [item, "a b c d x e f g h i j", "b a d c f e h g j i", "a b c d x x x x e f g h i j", "j i h g f e d c b a"]
    found = decontamination.find_items(documents(spark, texts), spark.createDataFrame([(1, item)], "item_id int, text string"))
    rows = {r.doc_id: (r["items"], r.near_items) for r in found.collect()}
    assert rows == {0: (["1"], []), 1: ([], ["1"]), 2: ([], ["1"]), 3: ([], []), 4: ([], [])}


def test_no_documents_or_no_items(spark):
    items = spark.createDataFrame([(1, "a b")], "item_id int, text string")
    assert decontamination.find_items(no_documents(spark), items).count() == 0
    found = decontamination.find_items(odd_documents(spark), items.where("false"))
    assert found.where("n_hit = 0").count() == odd_documents(spark).count()


def best_documents(docs: list[tuple[int | None, str | None]], item: str | None, k: int) -> list[tuple[int, int]]:
    """The (doc_id, score) of the best documents, scored one by one."""
    counts = [(i, Counter(words(text))) for i, text in docs]
    n_docs, n_words = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    holders = {word: sum(word in c for _, c in counts) for word in words(item)}
    scores = []
    for doc_id, count in counts:
        m = 100 - 75 + 75 * count.total() * n_docs // n_words
        score = 0
        for word in words(item):
            weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[word] + 1)))
            score += weight * (1_000_000_000 * count[word] // (1000 * count[word] + 8 * m))
        if score and doc_id is not None:
            scores.append((doc_id, score))
    return sorted(scores, key=lambda x: (-x[1], x[0]))[:k]


def test_documents_are_ranked_as_if_scored_one_by_one(spark):
    texts = [prose(s, 5 + s % 90, vocabulary=60) for s in range(300)] + [prose(5, 40, vocabulary=60)] * 30
    docs = documents(spark, texts).union(odd_documents(spark).select("doc_id", "text", "lang", "source", "n_chars")
                                         .withColumn("doc_id", F.col("doc_id") + 1000)).repartition(5)
    item_texts = [prose(s, 1 + s, vocabulary=60) for s in range(40)] + [None, "", "nowhere", "w1x1 W1x1 w1X1 é", prose(3, 900)]
    items = spark.createDataFrame(list(enumerate(item_texts)) + [(None, "w3x3")], "item_id int, text string")
    known = [(r.doc_id, r.text) for r in docs.collect()]
    found = {}
    for r in ranked_search.rank_documents(docs, items, k=7).orderBy("item_id", "rank").collect():
        found.setdefault(r.item_id, []).append((r.doc_id, r.score))
        assert r["rank"] == len(found[r.item_id])
    expected = {i: best_documents(known, x, 7) for i, x in enumerate(item_texts)}
    assert found == {i: x for i, x in expected.items() if x}


def test_small_batches_of_items_give_the_same_ranks(spark, monkeypatch):
    docs = documents(spark, [prose(s, 60, vocabulary=40) for s in range(100)]).repartition(3)
    items = spark.createDataFrame([(i, prose(i + 7, 12, vocabulary=40)) for i in range(30)], "item_id int, text string")
    whole = sorted(ranked_search.rank_documents(docs, items).collect())
    passages = sorted(decontamination.find_items(docs, items, width=3).collect(), key=lambda r: r.doc_id)
    batches = lambda items: word_index.item_batches(items, words_per_batch=64)
    monkeypatch.setattr(ranked_search, "item_batches", batches)
    monkeypatch.setattr(decontamination, "item_batches", batches)
    assert batches(items).count() > 1
    assert sorted(ranked_search.rank_documents(docs, items).collect()) == whole and len(whole) == 300
    again = sorted(decontamination.find_items(docs, items, width=3).collect(), key=lambda r: r.doc_id)
    assert [(r.doc_id, r.n_hit, r["items"], r.near_items) for r in again] == \
        [(r.doc_id, r.n_hit, r["items"], r.near_items) for r in passages]


def test_bounds_skip_documents_without_losing_any():
    draw = np.random.default_rng(4)
    docs, items = (draw.integers(0, 9, (n, 30)) * (draw.random((n, 30)) < 0.2) for n in (500, 60))
    asked, tree = ranked_search.Tree(items.astype(float)), ranked_search.Tree(docs.astype(float))
    ranking = ranked_search.Ranking(len(items), 5)
    ranking.search(asked, tree, tree.order)
    scores = items @ docs.T
    expected = np.lexsort((np.broadcast_to(np.arange(500), scores.shape), -scores))[:, :5]
    assert (ranking.score == np.take_along_axis(scores, expected, axis=1)).all()
    assert (ranking.doc_id == expected)[ranking.score > 0].all()
