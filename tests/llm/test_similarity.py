"""Near copies, repeated passages, fingerprints and language-model scores against brute force."""

from __future__ import annotations

import hashlib
import math
from collections import Counter

import pytest

from orbis.llm import components, fingerprints, language_model, repeated_spans, similarity_join
from tests.llm.rows import documents, no_documents, odd_documents, prose


def edited(text: str, *places: int) -> str:
    words = text.split()
    for p in places:
        words[p] = f"edit{p}"
    return " ".join(words)


def jaccard(a: str, b: str) -> float:
    x, y = (set(zip(*[t.split()[i:] for i in range(5)])) for t in (a, b))
    return len(x & y) / len(x | y)


def test_every_similar_pair_is_linked(spark):
    base = [prose(i, 150) for i in range(12)]
    texts = [*base, *[edited(x, 20 + i) for i, x in enumerate(base)], *[edited(base[0], i, 149 - i) for i in range(30)],
             base[3], base[3]]
    found = similarity_join.similar_documents(documents(spark, texts), bucket_rows=8).collect()
    links = Counter(i for i, a in enumerate(texts) for j, b in enumerate(texts) if i != j and jaccard(a, b) >= 0.8)
    assert {r.doc_id: r.n_links for r in found} == {i: links[i] for i in range(len(texts))}
    assert {r.class_id for r in found} == set(range(12))


def test_a_large_group_is_compared_in_pieces(spark):
    text = prose(9, 200)
    texts = [edited(text, i) for i in range(180)]
    found = similarity_join.similar_documents(documents(spark, texts)).collect()
    assert all(r.n_links == 179 and r.class_id == 0 for r in found)


def test_odd_documents_have_a_class_each(spark):
    found = similarity_join.similar_documents(odd_documents(spark)).collect()
    assert sorted((r.class_id, r.n_links) for r in found if r.doc_id in (0, 1)) == [(0, 1), (0, 1)]
    assert all(r.class_id == r.doc_id and r.n_links == 0 for r in found if r.doc_id not in (0, 1))
    assert len(found) == odd_documents(spark).count()
    assert similarity_join.similar_documents(no_documents(spark)).count() == 0


def test_components_follow_long_chains(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (102, 101), (7, 7)]
    found = components.components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.root for r in found} == {**{i: 0 for i in range(1, 41)}, 101: 100, 102: 100}


def test_repeated_passages_stay_in_the_first_document(spark):
    passage = prose(50, 60)
    texts = [f"{prose(i, 40)} {passage} {prose(i + 10, 40)}" for i in range(4)] + [f"{passage} {passage}"]
    found = {r.doc_id: r for r in repeated_spans.remove_repeated_spans(documents(spark, texts)).collect()}
    assert found[0].text == texts[0] and found[0].n_removed == 0
    for i in range(1, 4):
        assert passage[:-40] not in found[i].text
        assert found[i].text.startswith(texts[i][:150])
        assert found[i].n_removed == len(texts[i]) - len(found[i].text) >= 0.9 * len(passage)
    assert found[4].text.strip() == ""


def test_runs_cover_a_passage_to_its_end():
    text = b"A b c d e f g h i j. Short one. Two. "
    start, end = repeated_spans.sentence_spans([b"", b"Other. Words of a text.", text], 2, 4)[3:]
    assert start.min() == 0 and end.max() == len(text.split())
    assert repeated_spans.without_spans(" a b  c d e f ", [(1, 3), (2, 4)]) == " a e f "
    assert repeated_spans.without_spans(" a b", [(0, 2)]) == ""


def test_odd_documents_keep_their_rows(spark):
    docs = odd_documents(spark)
    found = repeated_spans.remove_repeated_spans(docs)
    assert found.columns == [c for c in docs.columns if c != "n_removed"] + ["n_removed"]
    texts = {r.doc_id: r.text for r in found.collect()}
    assert found.count() == docs.count() and texts[1] == "" and texts[2] is None and texts[3] == ""
    assert len(texts[8].split()) == 60
    assert repeated_spans.remove_repeated_spans(no_documents(spark)).count() == 0


def test_fingerprints_follow_the_next_document(spark):
    docs = odd_documents(spark).dropDuplicates(["doc_id"]).where("doc_id IS NOT NULL")
    found = {r.doc_id: r for r in fingerprints.compare_with_edits(docs).collect()}
    texts = [r.text or "" for r in docs.orderBy("doc_id").collect()]
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        following, quarter = texts[(i + 1) % len(texts)], len(text) // 4
        changed = text[:len(text) - quarter] + following[:quarter]
        own, next_own, edit = map(fingerprints.fingerprint, (text, following, changed))
        assert found[i].edited_sha256 == hashlib.sha256(changed.encode()).hexdigest()
        assert (found[i].fingerprint, found[i].edited_fingerprint) == (own.hex(), edit.hex())
        assert found[i].near_next == fingerprints.likeness(own, next_own)
    assert fingerprints.compare_with_edits(no_documents(spark)).count() == 0


@pytest.mark.parametrize("blocks", [7, 8])
def test_all_fingerprints_within_the_radius_are_counted(spark, blocks):
    base = int(fingerprints.fingerprint(prose(1, 90)).hex(), 16)
    values = [base, base, *[base ^ (1 << 3 * i) ^ (1 << 100) for i in range(20)], base ^ 0x7F, base ^ (0x3F << 60), 0]
    rows = [(f"{v:032x}",) for v in values] + [(None,)]
    found = fingerprints.count_within(spark.createDataFrame(rows, "fingerprint string"), blocks=blocks).collect()
    expected = {f"{v:032x}": sum((v ^ w).bit_count() <= 6 for w in values) for v in values}
    assert {r.fingerprint: r.n_within for r in found} == expected


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_match_counts_of_the_other_documents(spark, order):
    docs = odd_documents(spark).where("doc_id <> 6")
    rows = docs.collect()
    words = [(r.text or "").lower().split() for r in rows]

    def grams(text: list[str]) -> Counter:
        return Counter(tuple(text[i:i + n]) for n in range(1, order + 1) for i in range(len(text) - n + 1))

    total, expected = sum(map(grams, words), Counter()), []
    for r, text in zip(rows, words):
        others, rest, sum_of_logs = total - grams(text), max(1, sum(map(len, words)) - len(text)), 0.0
        for i in range(len(text)):
            score = (others[text[i],] or 0.4) / rest
            for n in range(2, min(order, i + 1) + 1):
                gram = tuple(text[i - n + 1:i + 1])
                score = others[gram] / others[gram[:-1]] if others[gram] else 0.4 * score
            sum_of_logs += math.log(score)
        expected.append((r.doc_id, len(text), round(sum_of_logs, 6)))
    found = language_model.score_documents(docs, order=order, block_bytes=200).collect()
    assert sorted((r.doc_id, r.n_words, round(r.log_score, 6)) for r in found) == sorted(expected)
    assert language_model.score_documents(no_documents(spark)).count() == 0
