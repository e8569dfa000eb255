"""Repeated passages without punctuation."""

from __future__ import annotations

import numpy as np

from orbis.llm.repeated_spans import remove_repeated_spans
from tests.llm.rows import documents


def test_passages_without_marks_are_removed(spark):
    # Made-up words without any marks: a passage of 55 words inside two texts, and a text with an exact copy.
    rng = np.random.default_rng(4)
    make = lambda n: " ".join("".join(rng.choice(list("abcdefghijklm"), 6)) for _ in range(n))
    passage, whole = make(55), make(40)
    texts = [f"{make(9)} {passage} {make(14)}", f"{make(21)} {passage} {make(5)}", whole, whole]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = {x["doc_id"]: x for x in remove_repeated_spans(docs).collect()}
    assert [kept[i]["n_removed"] for i in (0, 2)] == [0, 0]
    assert len(set(kept[1]["text"].split()) & set(passage.split())) < 32
    assert set(texts[1].split()) - set(passage.split()) <= set(kept[1]["text"].split())
    assert kept[3]["text"] == ""


def runs(sentences: list[str], words: int) -> set[tuple[int, int]]:
    """The shortest runs of two or more sentences and so many words that begin or end at each sentence."""
    long = lambda a, b: b - a >= 2 and sum(len(x.split()) for x in sentences[a:b]) >= words
    n, found = len(sentences), set()
    for i in range(n + 1):
        found |= {(i, b) for b in [next((b for b in range(i, n + 1) if long(i, b)), None)] if b is not None}
        found |= {(a, i) for a in [next((a for a in range(i, -1, -1) if long(a, i)), None)] if a is not None}
    return found


def test_removed_sentences_equal_a_search_run_by_run(spark):
    draw = np.random.default_rng(5)
    known = [" ".join(f"w{x}" for x in draw.integers(0, 99, draw.integers(1, 9))) + "." for _ in range(25)]
    docs = [[known[i] for i in draw.integers(0, 25, draw.integers(0, 40))] for _ in range(60)]
    seen, expected = set(), []
    for sentences in docs:
        covered = set()
        own = set()
        for a, b in sorted(runs(sentences, 6)):
            run = tuple(sentences[a:b])
            if run in seen or run in own:
                covered |= set(range(a, b))
            own.add(run)
        seen |= own
        expected.append([x for i, x in enumerate(sentences) if i not in covered])
    found = remove_repeated_spans(documents(spark, [" ".join(x) for x in docs]), words=6).orderBy("doc_id").collect()
    assert [r.text.split() for r in found] == [" ".join(x).split() for x in expected]
    assert 0 < sum(map(len, expected)) < sum(map(len, docs))
