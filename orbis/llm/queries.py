"""The corpus operators applied to the tables of one folder: each takes (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from orbis.config import fresh_path
from orbis.llm import (
    decontamination, fingerprints, language_model, mixing, packing, quality, ranked_search, repeated_spans, sharding,
    similarity_join, token_files, vector_search,
)
from orbis.llm.common import saved
from orbis.llm.tokens import default_tokenizer


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score, from trees that never saw the held-out quarter of the labels."""
    docs = table(spark, tables_dir, "documents")
    labels = table(spark, tables_dir, "labels").where(~quality.held_out())
    scored = docs.select("doc_id", quality.held_out().alias("held_out"),
                         quality.quality_score(quality.fit_quality(docs, labels)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def tokenized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place among all token ids and a checksum of its own, read back from token files."""
    path = fresh_path(spark, "token-files")
    token_files.write_token_files(table(spark, tables_dir, "documents"), path, default_tokenizer())
    read = token_files.read_token_files(spark, path)
    return read.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in 40 shards of near-equal bytes."""
    text = F.coalesce("text", F.lit(""))
    rows = table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.contiguous_shards(rows, 40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others."""
    vectors = table(spark, tables_dir, "embeddings").select(
        "vec_id", vector_search.scaled_vector("embedding").alias("vector"))
    return vector_search.top_inner_products(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's sampling probability towards even source, language and topic shares, and its draw."""
    docs = table(spark, tables_dir, "documents").withColumn("words", mixing.words_of("text"))
    docs = saved(docs.select("doc_id", "source", "lang", mixing.dominant_word_topic(F.col("words")).alias("topic"),
                             F.size("words").alias("tokens")), "document-topics")
    return mixing.mix(docs, ["source", "lang", "topic"])


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the passages removed that already stand in an earlier one."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return repeated_spans.remove_repeated_spans(docs)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint, its likeness to an edited copy and to the next document, and how many are near it."""
    compared = saved(fingerprints.compare_with_edits(table(spark, tables_dir, "documents")), "document-fingerprints")
    # Copies that share four fifths of their five-word runs mostly differ in 6 to 12 bits.
    near = fingerprints.count_within(compared, radius=12, blocks=14)
    return compared.join(near, "fingerprint").select(*compared.columns, "n_within")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's class of near copies and how many others share four fifths of its five-word runs."""
    return similarity_join.similar_documents(table(spark, tables_dir, "documents"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of every document in sequences of 2,048 token ids, with a checksum of its ids."""
    pieces = packing.pack_documents(table(spark, tables_dir, "documents"), default_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log score under a language model of all others."""
    return language_model.score_documents(table(spark, tables_dir, "documents"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's words that stand inside ten words in a row of a benchmark item, and the items they come from."""
    found = decontamination.find_items(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), F.size("near_items").cast("long").alias("n_near_items"))


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that score highest for the words of each benchmark item."""
    return ranked_search.rank_documents(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"), k=10)
