"""Readers for point tables: site points, profile vectors, center sets, point text.

``valid_points`` turns a stored table with an array column into the library's
point layout (``id``, ``c0 .. c{d-1}``, ``weight``); rows whose array is null,
of another length, or holds a null, NaN or infinite value are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from orbis.functions import geometry as G
from orbis.functions import parsing as P
from orbis.operators.ordering import with_sequence
from orbis.sources.tables import read_table

SITE_DIMS = 2
PROFILE_DIMS = 8

# Declared layout of the typed point table built from point text.
TYPED_POINT_SCHEMA = StructType([
    StructField("id", LongType(), False),
    StructField("coords", ArrayType(DoubleType()), False),
    StructField("weight", LongType(), False),
    StructField("file_name", StringType(), False),
    StructField("line_no", LongType(), False),
])

# A finite decimal: optional sign, digits with an optional point, optional exponent.
FINITE_DECIMAL = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"


def read_site_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "site_points")


def read_profile_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "profile_vectors")


def read_center_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "center_sets")


def valid_points(
    table: DataFrame,
    d: int,
    id_col: str = "point_id",
    coords_col: str = "coords",
    weight_col: str | None = "weight",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Rows with exactly ``d`` finite coordinates, in the library's point layout."""
    coords = F.col(coords_col)
    weight = F.col(weight_col).cast("bigint") if weight_col else F.lit(1).cast("bigint")
    return table.where(G.has_valid_coords(coords, d)).select(
        F.col(id_col).cast("bigint").alias("id"),
        *[coords[i].cast("double").alias(f"c{i}") for i in range(d)],
        weight.alias("weight"),
        *keep,
    )


def site_points(spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid site points (two finite coordinates) with their weights."""
    return valid_points(read_site_points(spark, tables_dir), SITE_DIMS, keep=keep)


def profile_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid profile vectors (eight finite values), each with weight 1."""
    return valid_points(
        read_profile_vectors(spark, tables_dir), PROFILE_DIMS, id_col="vector_id", weight_col=None
    )


def center_table(centers: DataFrame, d: int, set_col: str | None = "set_id") -> DataFrame:
    """Center sets as ``set_id, rank, c0 .. c{d-1}``."""
    sel = [F.col(set_col).alias("set_id")] if set_col else [F.lit("").alias("set_id")]
    return centers.select(
        *sel,
        F.col("rank").cast("int").alias("rank"),
        *[F.col("coords")[i].cast("double").alias(f"c{i}") for i in range(d)],
    )


def classify_point_lines(lines: DataFrame, d: int) -> DataFrame:
    """Point text lines with parsed ``coords`` and a rejection reason (null if accepted).

    A line is a point when it splits at every comma into exactly ``d`` pieces
    that, with surrounding white space removed, are finite decimal numbers.
    """
    pieces = F.split(F.col("line"), ",", -1)
    trimmed = F.transform(pieces, lambda p: F.regexp_replace(p, r"^\s+|\s+\z", ""))
    parsed = F.transform(trimmed, lambda p: F.when(p.rlike(FINITE_DECIMAL), p.try_cast("double")))
    reason = (
        F.when(P.is_blank(F.col("line")), F.lit("blank"))
        .when(F.size(pieces) != d, F.lit("wrong_piece_count"))
        .when(~F.forall(parsed, G.is_finite), F.lit("not_a_finite_number"))
    )
    return lines.select("file_name", "line_no", "line", parsed.alias("coords"), reason.alias("reason"))


def typed_points_from_lines(classified: DataFrame) -> DataFrame:
    """Accepted point lines numbered 0, 1, 2, ... in (file_name, line_no) order."""
    accepted = classified.where(F.col("reason").isNull()).select("file_name", "line_no", "coords")
    numbered = with_sequence(accepted, ["file_name", "line_no"], "id")
    return numbered.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) if f.name != "weight" else F.lit(1).cast("bigint").alias("weight")
          for f in TYPED_POINT_SCHEMA.fields]
    )


def points_from_typed(typed: DataFrame, d: int) -> DataFrame:
    """The typed point table in the library's point layout."""
    return valid_points(typed, d, id_col="id")
