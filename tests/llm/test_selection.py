"""Quality trees, source mixing, shards and vector search."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from orbis.llm import mixing, quality, sharding, vector_search
from tests.llm.rows import documents, no_documents, odd_documents


def test_trees_learn_an_uneven_rule():
    draw = np.random.default_rng(1)
    x = draw.random((4000, 5))
    y = ((x[:, 0] > 0.3) & (x[:, 3] < 0.8)).astype(float)
    trees = quality.fit_trees(x[:3000], y[:3000])
    assert ((trees.score(x[3000:]) > 0.5) == y[3000:]).mean() > 0.98


def test_quality_holds_on_documents_left_out(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{x}.parquet") for x in ("documents", "labels"))
    trees = quality.fit_quality(docs, labels.where(~quality.held_out()))
    found = docs.join(labels.where(quality.held_out()), "doc_id").select("quality", quality.quality_score(trees).alias("p"))
    right = found.select(F.avg(((F.col("p") >= 0.7) == (F.col("quality") == 1)).cast("int"))).first()[0]
    assert right > 0.95


def test_text_statistics_see_every_byte():
    dense = slice(len(quality.CLASSES) + 1, len(quality.CLASSES) + 1 + len(quality.LOCAL))
    assert quality.text_statistics("")[dense] == [0] * 5
    assert quality.text_statistics("a1")[dense] == [0, 0.5, 0, 0, 0]
    for length in (256, 300, 511, 513):
        text = "a" * (length - 64) + "|" * 64
        assert quality.text_statistics(text)[dense] == [0, 0, 0, 0.25, 0], length


def test_quality_scores_odd_documents(spark):
    labels = spark.createDataFrame([(0, 1), (5, 0), (None, 1), (8, None)], "doc_id long, quality int")
    trees = quality.fit_quality(odd_documents(spark), labels)
    found = odd_documents(spark).withColumn("p", quality.quality_score(trees)).collect()
    assert all(0 <= r.p <= 1 for r in found) and len(found) == odd_documents(spark).count()
    untaught = quality.fit_quality(no_documents(spark), labels)
    assert untaught.score(np.zeros((1, 40))).tolist() == [0.5]


def test_shards_are_contiguous_and_balanced(spark):
    rows = spark.range(1000).select(F.col("id").alias("doc_id"), (F.col("id") % 7 * 10 + 1).alias("size"))
    found = sharding.contiguous_shards(rows, 8).orderBy("doc_id").collect()
    shards = [r["shard"] for r in found]
    assert shards == sorted(shards) and set(shards) == set(range(8))
    sizes = [sum(r["size"] for r in found if r["shard"] == s) for s in range(8)]
    assert max(sizes) - min(sizes) <= 2 * 61
    for s in range(8):
        assert [r["slot"] for r in found if r["shard"] == s] == list(range(shards.count(s)))


def test_shards_hold_odd_rows(spark):
    rows = odd_documents(spark).withColumn("size", F.octet_length("text"))
    found = sharding.contiguous_shards(rows, 3)
    assert found.count() == rows.count() and found.where("shard NOT BETWEEN 0 AND 2 OR slot IS NULL").count() == 0
    assert found.groupBy("shard", "slot").count().where("count > 1").count() == 0
    assert sharding.contiguous_shards(no_documents(spark).withColumn("size", F.lit(1)), 3).count() == 0


def test_search_finds_the_highest_products(spark):
    draw = np.random.default_rng(2)
    rows = [(i, draw.normal(size=6).round(1).tolist()) for i in range(400)]
    rows += [(400, None), (401, [1.0, None]), (402, [float("nan")] * 6), (403, []), (404, [0.5, 0.5]), (3, rows[3][1])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>") \
        .select("vec_id", vector_search.scaled_vector("embedding").alias("vector"))
    found = vector_search.top_inner_products(vectors, vectors.where("vec_id % 10 = 3 OR vec_id > 399"), k=5,
                                             vectors_per_cell=90, queries_per_cell=20)
    whole = {i: np.floor(256 * np.array([*v, *[0] * (6 - len(v))])) for i, v in rows if i not in (400, 401, 402)}
    expected = {(q, rank + 1, i, int(s)) for q in whole if q % 10 == 3 or q > 399
                for rank, (s, i) in enumerate(sorted(((whole[q] @ v, i) for i, v in whole.items() if i != q),
                                                     key=lambda x: (-x[0], x[1]))[:5])}
    assert {tuple(r) for r in found.collect()} == expected
    assert vector_search.top_inner_products(vectors.where("vec_id < 0"), vectors).count() == 0


def test_scores_beyond_doubles_stay_exact():
    a = np.array([[2.0**31, 1.0]])
    assert vector_search._dot(a, a).tolist() == [[2**62 + 1]]


def test_raked_weights_meet_all_targets(spark):
    cells = spark.createDataFrame([(s, lang, (i * 37 + j * 11) % 50 + 5) for i, s in enumerate("abcd")
                                   for j, lang in enumerate(["en", "de", None])], "source string, lang string, tokens long")
    targets = {c: mixing.tempered_shares(cells, c, 0.0) for c in ("source", "lang")}
    found = mixing.rake(cells, targets, tolerance=1e-6).toPandas()
    for column, n in (("source", 4), ("lang", 3)):
        shares = found.groupby(column, dropna=False).weight.sum() / found.weight.sum()
        assert shares.tolist() == pytest.approx([1 / n] * n, abs=1e-5)


def test_sampled_tokens_come_near_the_targets(spark):
    docs = spark.range(20_000).selectExpr("id AS doc_id", "IF(id % 10 < 7, 'large', 'small') AS source", "10 AS tokens")
    found = mixing.mix(docs, ["source"], keep=0.5, power=0.0)
    held = {r.source: r["count"] for r in found.where("sampled").groupBy("source").count().collect()}
    assert held["small"] == pytest.approx(5000, rel=0.05) and held["large"] == pytest.approx(5000, rel=0.05)
    assert found.select("doc_id", "sampled").exceptAll(
        mixing.mix(docs, ["source"], keep=0.5, power=0.0).select("doc_id", "sampled")).count() == 0


def test_mixing_keeps_every_odd_row(spark):
    words = mixing.words_of("text")
    docs = odd_documents(spark).withColumns({"tokens": F.size(words), "topic": mixing.dominant_word_topic(words)})
    found = mixing.mix(docs, ["source", "lang", "topic"])
    assert found.count() == docs.count() and found.where("probability NOT BETWEEN 0 AND 1").count() == 0
    empty = no_documents(spark).withColumn("tokens", F.lit(1))
    assert mixing.mix(empty, ["source", "lang"]).count() == 0


def test_a_topic_is_the_word_repeated_most(spark):
    texts = ["planet planet Gardens planets", "PLANET, planet! gardens", "tiny one", None]
    topics = [r.t for r in documents(spark, texts).orderBy("doc_id").select(
        mixing.dominant_word_topic(mixing.words_of("text"), n_topics=1000).alias("t")).collect()]
    assert topics[0] == topics[1] >= 0 and topics[2:] == [-1, -1]
