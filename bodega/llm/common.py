"""Helpers shared by the corpus operators."""

from __future__ import annotations

import string
import uuid
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from bodega.session import shared_dir


def lower_ascii(text: Column) -> Column:
    """A-Z lower-cased, every other character kept."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared checkpoint folder, so that
    later steps neither repeat the work nor lose it with an executor."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(f"{shared_dir(df.sparkSession)}/checkpoints")
    return df.checkpoint()


def store(df: DataFrame) -> DataFrame:
    """Like ``cut_lineage``, but as compressed columns, of which later steps read only what they need."""
    folder = f"{shared_dir(df.sparkSession)}/corpus-steps/{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def id_schema(docs: DataFrame, columns: str) -> StructType:
    """doc_id as it is in ``docs``, whatever its type, followed by ``columns``."""
    return StructType([StructField("doc_id", docs.schema["doc_id"].dataType), *StructType.fromDDL(columns)])


def key_filter(keys: DataFrame, column: str) -> Callable[[np.ndarray], np.ndarray]:
    """Test for an array of longs that is true for all ``keys`` and few other values.

    The filter keeps rows without a partner out of a shuffle. It has 16 to 32
    bits for each key, so at most one other value in 16 passes.
    """
    keys = cut_lineage(keys.select(column).distinct())
    bits = 1 << max(20, (16 * keys.count()).bit_length())
    bit = F.pmod(F.col(column), F.lit(bits)) + 1  # buckets of bits count from 1
    pieces = keys.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")
    )
    packed = np.zeros(bits // 8, np.uint8)
    for bucket, piece in pieces.collect():
        packed[(bucket - 1) * len(piece) : bucket * len(piece)] = np.frombuffer(piece, np.uint8)

    def test(values: np.ndarray) -> np.ndarray:
        place = values % bits
        return (packed[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)

    return test


def may_contain(keys: DataFrame, column: str) -> Callable[[str], Column]:
    """The test of ``key_filter`` for a long column."""
    found = key_filter(keys, column)

    def test(values: pa.Array) -> pa.Array:
        return pa.array(found(values.to_numpy(zero_copy_only=False)))

    return F.arrow_udf(test, "boolean")
