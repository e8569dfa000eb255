"""Token ids, token files and packed sequences against the tokenizer's own output."""

from __future__ import annotations

import functools
import random
import zlib

import numpy as np
import pytest

from orbis.config import fresh_path
from orbis.llm import packing, token_files
from orbis.llm.tokens import Encoder, default_tokenizer
from tests.llm.rows import documents, no_documents, odd_documents, prose


@functools.cache
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(default_tokenizer())


def whole(text: str | None) -> bytes:
    ids = tokenizer().encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, 1], "<u4").tobytes()


def test_words_encode_like_whole_texts():
    draw = random.Random(3)
    letters = "aZéÉß .,!?'s12\n\t _#日本ΣİŒÿÝ"
    texts = ["".join(draw.choice(letters) for _ in range(70)) for _ in range(500)]
    texts += [None, "", "<|endoftext|> a<|startoftext|>", "don't we'll\r\nx"]
    small = Encoder(default_tokenizer(), max_words=50)
    for _ in range(2):
        assert [x + b"\1\0\0\0" for x in small.encode(texts)] == [whole(x) for x in texts]
    assert len(small.words) < 5000


def test_token_files_return_what_was_written(spark):
    docs = odd_documents(spark)
    path = fresh_path(spark, "token-files-test")
    token_files.write_token_files(docs, path, default_tokenizer(), block_docs=3)
    found = token_files.read_token_files(spark, path).orderBy("start").collect()
    rows = sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.text or ""))
    assert [r.doc_id for r in found] == [r.doc_id for r in rows]
    assert [bytes(r.ids) for r in found] == [whole(r.text) for r in rows]
    assert [r.start for r in found] == np.cumsum([0, *[r.n_tokens for r in found]])[:-1].tolist()


def test_single_documents_are_found_in_token_files(spark):
    path = fresh_path(spark, "token-files-test")
    texts = [prose(i, 40) for i in range(60)]
    token_files.write_token_files(documents(spark, texts), path, default_tokenizer(), block_docs=8)
    found = token_files.read_token_files(spark, path, doc_ids=[5, 41, 999]).collect()
    assert {r.doc_id: bytes(r.ids) for r in found} == {i: whole(texts[i]) for i in (5, 41)}


def test_empty_tables_give_empty_results(spark):
    path = fresh_path(spark, "token-files-test")
    token_files.write_token_files(no_documents(spark), path, default_tokenizer())
    assert token_files.read_token_files(spark, path).count() == 0
    assert packing.pack_documents(no_documents(spark), default_tokenizer()).count() == 0


@pytest.mark.parametrize("shard_tokens", [2_000_000, 3_000])
def test_packing_keeps_every_id_once(spark, shard_tokens):
    docs = odd_documents(spark).union(odd_documents(spark).withColumn("doc_id", packing.F.col("doc_id") + 100))
    pieces = packing.pack_documents(docs, default_tokenizer(), window=64, shard_tokens=shard_tokens).collect()
    texts = {}
    for p in sorted(pieces, key=lambda p: p.start):
        texts.setdefault((p.doc_id, p.doc_tokens), []).append(p)
    for r in docs.dropDuplicates(["doc_id"]).where("doc_id IS NOT NULL AND doc_id % 100 <> 8").collect():
        ids = whole(r.text)
        own = texts[r.doc_id, len(ids) // 4]
        assert b"".join(bytes(p.ids) for p in own) == ids
        assert zlib.crc32(ids[:4 * own[0].length]) == zlib.crc32(bytes(own[0].ids))
    by_sequence = {}
    for p in pieces:
        by_sequence.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for held in by_sequence.values():
        held.sort()
        assert [o for o, _ in held] == np.cumsum([0, *[n for _, n in held]])[:-1].tolist()
        assert sum(n for _, n in held) <= 64
    assert sum(p.length for p in pieces) == sum(len(whole(r.text)) // 4 for r in docs.collect())


def test_a_seed_is_packed_with_its_neighbour():
    docs = [np.array(x, "<u4") for x in ([5, 6, 7, 8], [20, 21, 22, 23], [5, 6, 7, 9], [30, 31, 32, 33])]
    idf = np.ones(40)
    pieces = list(packing.pack_shard(docs, idf, mean_length=4, window=8))
    assert [(doc, sequence) for doc, _, _, sequence, _ in pieces][:2] == [(0, 0), (2, 0)]
