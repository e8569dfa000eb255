"""Tokenised documents in compressed files with access to single documents.

A token folder holds two Parquet tables.  ``dictionary`` is one row: a
zstandard dictionary trained on serialized id arrays and its hash.  ``blocks``
holds the documents: each row packs some consecutive documents, every one
compressed by itself with the shared dictionary, and an index of where each
begins, so a reader decompresses only the documents it wants.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from orbis.llm.common import slices, texts_of
from orbis.llm.tokens import encoder

BLOCKS = """part int, part_tokens_before long, doc_ids array<long>, n_tokens array<int>,
    offsets array<int>, payload binary, dictionary_hash long"""
DOCUMENTS = "doc_id long, part int, start_in_part long, n_tokens long, ids binary"


@functools.lru_cache(maxsize=4)
def _codec(dictionary: bytes):
    import zstandard

    shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(dict_data=shared), zstandard.ZstdDecompressor(dict_data=shared)


def train_dictionary(docs: DataFrame, tokenizer: str, end_id: int, sample_docs: int = 500,
                     sample_bytes: int = 8_192, dictionary_bytes: int = 65_536) -> tuple[bytes, int]:
    """A dictionary trained on ``sample_docs`` documents, of each at most ``sample_bytes``, and its hash.

    The sample bounds only what the dictionary learns from.  With too few
    documents to train on, the dictionary is empty and documents are
    compressed without one.
    """

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        ids = [x[:sample_bytes] for batch in slices(batches, "text")
               for x in encoder(tokenizer).encode(batch["text"].to_pylist(), end_id)]
        try:
            made = zstandard.train_dictionary(dictionary_bytes, ids, k=256, d=8).as_bytes() if len(ids) > 10 else b""
        except zstandard.ZstdError:
            made = b""
        yield pa.RecordBatch.from_pydict({"dictionary": pa.array([made], pa.binary())})

    sample = docs.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_docs).select("text").coalesce(1)
    row = sample.mapInArrow(train, "dictionary binary").withColumn("hash", F.xxhash64("dictionary")).first()
    return (bytes(row["dictionary"]), row["hash"]) if row else (b"", 0)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1, block_docs: int = 256) -> None:
    """Write the ids of every text (null: empty) in ascending ``doc_id`` order to the new folder ``path``.

    ``end_id`` closes each document.  Null ids come first; rows that share an
    id are all kept, ordered by their text.  Other columns are not read.
    """
    docs = texts_of(docs)
    spark = docs.sparkSession
    dictionary, dictionary_hash = train_dictionary(docs, tokenizer, end_id)
    spark.createDataFrame([(dictionary, dictionary_hash)], "dictionary binary, hash long") \
        .coalesce(1).write.parquet(f"{path}/dictionary")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = _codec(dictionary)[0].compress
        part, before = TaskContext.get().partitionId(), 0
        for batch in slices(batches, "text"):
            for at in range(0, batch.num_rows, block_docs):
                piece = batch.slice(at, block_docs)
                ids = encoder(tokenizer).encode(piece["text"].to_pylist(), end_id)
                packed = [compress(x) for x in ids]
                counts = [len(x) // 4 for x in ids]
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([part], pa.int32()),
                    "part_tokens_before": pa.array([before], pa.int64()),
                    "doc_ids": pa.array([piece["doc_id"].to_pylist()], pa.list_(pa.int64())),
                    "n_tokens": pa.array([counts], pa.list_(pa.int32())),
                    "offsets": pa.array([np.cumsum([0, *map(len, packed)])], pa.list_(pa.int32())),
                    "payload": pa.array([b"".join(packed)], pa.binary()),
                    "dictionary_hash": pa.array([dictionary_hash], pa.int64()),
                })
                before += sum(counts)

    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(pack, BLOCKS).write.option("compression", "uncompressed").parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """The documents of a token folder: doc_id, start, n_tokens, ids.

    ``start`` counts the ids of all documents before it; ``ids`` holds
    little-endian unsigned 32-bit integers.  With ``doc_ids``, only the blocks
    that hold them are read and only those documents decompressed.
    """
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    row = spark.read.parquet(f"{path}/dictionary").first()
    dictionary, dictionary_hash = bytes(row["dictionary"]), row["hash"]
    wanted = None if doc_ids is None else set(doc_ids)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompress = _codec(dictionary)[1].decompress
        for batch in batches:
            for block in batch.to_pylist():
                if block["dictionary_hash"] != dictionary_hash:
                    raise ValueError("a block was written with another dictionary")
                starts = np.cumsum([block["part_tokens_before"], *block["n_tokens"]])
                keep = [i for i, x in enumerate(block["doc_ids"]) if wanted is None or x in wanted]
                at = block["offsets"]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array([block["doc_ids"][i] for i in keep], pa.int64()),
                    "part": pa.array([block["part"]] * len(keep), pa.int32()),
                    "start_in_part": pa.array([starts[i] for i in keep], pa.int64()),
                    "n_tokens": pa.array([block["n_tokens"][i] for i in keep], pa.int64()),
                    "ids": pa.array([decompress(block["payload"][at[i]:at[i + 1]]) for i in keep], pa.binary()),
                })

    # One row per file part: where its documents begin among all.
    totals = blocks.select("part", F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, x: a + x).alias("n"))
    parts = totals.groupBy("part").agg(F.sum("n").alias("n"))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("part", F.coalesce(before, F.lit(0)).alias("part_start"))
    if doc_ids is not None:
        blocks = blocks.where(F.arrays_overlap("doc_ids", F.array(*[F.lit(x).cast("long") for x in doc_ids])))
    documents = blocks.mapInArrow(unpack, DOCUMENTS).join(F.broadcast(parts), "part")
    return documents.select("doc_id", (F.col("part_start") + F.col("start_in_part")).alias("start"), "n_tokens", "ids")
