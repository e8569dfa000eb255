"""Helpers that several corpus operators share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from orbis.config import fresh_path


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder under the shared checkpoint folder, and read back.

    Cuts the lineage: later stages reread the files, whichever executors are lost.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def texts_of(docs: DataFrame) -> DataFrame:
    """The columns doc_id (long) and text, to be sent to Python in batches of bounded bytes.

    One row may hold a word or a book, so a batch is bounded by its size, for the
    rest of the session; Spark's own bound counts rows.
    """
    conf = docs.sparkSession.conf
    conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(4 << 20))
    conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2000")
    return docs.select(F.col("doc_id").cast("long"), "text")


def slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The batches cut so that each slice holds about ``max_bytes`` of ``column``.

    A single longer value forms a slice of its own, so Python never holds many
    very long texts at once.
    """
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_pylist()
        start = held = 0
        for i, size in enumerate(sizes):
            if held and held + size > max_bytes:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size
        if start < batch.num_rows:
            yield batch.slice(start)


def word_hashes(words: list[str]) -> np.ndarray:
    """A 64-bit hash of each word."""
    import xxhash

    known = {w: xxhash.xxh3_64_intdigest(w) for w in set(words)}
    return np.fromiter(map(known.__getitem__, words), np.uint64, len(words))


def unit_hash(*columns: Column) -> Column:
    """A number in [0, 1) that depends on the columns' values alone, so a retried task draws it again."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / F.lit(float(1 << 53))


def same(left: DataFrame, right: DataFrame, column: str) -> Column:
    """Equality of one column on both sides, with null equal to null."""
    return left[column].eqNullSafe(right[column])


def pair_cells(members: DataFrame, key: str, member: str, piece_rows: int = 128) -> DataFrame:
    """Deals the rows of each group out so that any two meet in exactly one small cell.

    A group is cut into pieces of about ``piece_rows`` rows by a hash of
    ``member``, and each pair of pieces forms a cell (``low``, ``high``) of its
    group: a large group becomes many tasks.  Rows of a cell are to be compared
    if they lie in different pieces, or all of them where low = high.  Groups of
    one row are left out, since nothing meets there.
    """
    sizes = members.groupBy(F.col(key).alias("_key")).agg(F.count("*").alias("_n")).where("_n > 1")
    pieces = F.ceil(F.col("_n") / piece_rows).cast("int")
    dealt = members.join(sizes, F.col(key) == F.col("_key")).drop("_key")
    dealt = dealt.withColumn("piece", F.pmod(F.xxhash64(member, F.lit(7)), pieces).cast("int"))
    dealt = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), pieces - 1)))
    return dealt.withColumns({"low": F.least("piece", "_other"), "high": F.greatest("piece", "_other")}) \
        .drop("_n", "_other")


def groups(batches: Iterator[pa.RecordBatch], key: list[str]) -> Iterator[pa.Table]:
    """The runs of rows with equal ``key`` in a sorted stream, also across batches."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = [batch[k].to_numpy(zero_copy_only=False) for k in key]
        changed = np.zeros(batch.num_rows, bool)
        for values in keys:
            changed[1:] |= values[1:] != values[:-1]
        changed[0] = last is not None and last != tuple(values[0] for values in keys)
        start = 0
        for end in [*np.flatnonzero(changed), batch.num_rows]:
            if end > start:
                held.append(batch.slice(start, end - start))
            if end < batch.num_rows and held:
                yield pa.Table.from_batches(held)
                held = []
            start = end
        last = tuple(values[-1] for values in keys)
    if held:
        yield pa.Table.from_batches(held)
