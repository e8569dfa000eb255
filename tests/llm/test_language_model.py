"""Language-model scores: two words of context count."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from orbis.llm.language_model import score_documents


def expected(texts: list[str], at: int, order: int = 3) -> float:
    """The stupid-backoff score of one text under the counts of the others, gram by gram."""
    others = [x.split() for i, x in enumerate(texts) if i != at]
    counts = Counter(tuple(x[i:i + n]) for x in others for n in range(1, order + 1) for i in range(len(x) - n + 1))
    total, words, score = sum(map(len, others)), texts[at].split(), 0.0
    for i in range(len(words)):
        penalty = 1.0
        for n in range(min(order, i + 1), 0, -1):
            gram = tuple(words[i + 1 - n:i + 1])
            if counts[gram]:
                score += math.log(penalty * counts[gram] / (counts[gram[:-1]] if n > 1 else total))
                break
            penalty *= 0.4
        else:
            score += math.log(penalty / total)
    return score


def test_scores_use_two_words_of_context(spark):
    texts = ["we read the old book", "they read the old map", "we sold the old house", "read the old book again", "the old map"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scores = {x["doc_id"]: x["log_score"] for x in score_documents(docs, block_bytes=40).collect()}
    assert scores == {i: pytest.approx(expected(texts, i)) for i in range(len(texts))}
