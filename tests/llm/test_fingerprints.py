"""Fingerprint neighbours: edited copies count."""

from __future__ import annotations

import numpy as np

from orbis.llm.queries import document_fingerprints


def runs(words: list[str]) -> set[tuple[str, ...]]:
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def test_copies_that_share_four_fifths_of_their_runs_are_near(spark, tmp_path):
    # Made-up texts of 200 words and copies with four words changed.
    rng = np.random.default_rng(3)
    words = ["".join(rng.choice(list("abcdefghijklmnoprstuvw"), rng.integers(2, 10))) for _ in range(3000)]
    texts = []
    for _ in range(40):
        text = list(rng.choice(words, 200))
        copy = [*text]
        for at in (20, 70, 120, 170):
            copy[at] = str(rng.choice(words))
        assert len(runs(text) & runs(copy)) / len(runs(text) | runs(copy)) >= 0.8
        texts += [" ".join(text), " ".join(copy)]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {x["fingerprint"]: x["n_within"] for x in document_fingerprints(spark, str(tmp_path)).collect()}
    assert found == {x: sum((int(x, 16) ^ int(y, 16)).bit_count() <= 12 for y in found) for x in found}
    assert sum(n > 1 for n in found.values()) >= 0.8 * len(found)
