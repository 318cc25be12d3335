"""Deterministic identity of source rows.

Raw flight rows repeat exactly, so no column set identifies a row. Parquet
scans expose each row's file and position (``_metadata.file_path`` and
``_metadata.row_index``); both are fixed by the input, so a recomputed task
reproduces them, unlike ``monotonically_increasing_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bodega.operators.keys import assign_keys

SRC_FILE = "src_file"
SRC_ROW = "src_row"
ROW_ID = "row_id"

_ROW_BITS = 40  # up to 2^40 rows per file, 2^23 files


def with_source_position(df: DataFrame) -> DataFrame:
    """Add ``src_file`` and ``src_row`` from a file scan's hidden metadata."""
    return df.withColumn(SRC_FILE, F.col("_metadata.file_path")).withColumn(
        SRC_ROW, F.col("_metadata.row_index")
    )


def with_row_id(df: DataFrame) -> DataFrame:
    """Add ``row_id``: a distinct positive bigint per source row.

    Files are numbered densely (one row per input file; Spark broadcasts that
    table while it is small), then
    ``row_id = file_number * 2^40 + row_index + 1``.
    """
    files = assign_keys(df.select(SRC_FILE).distinct(), "__file_no", [SRC_FILE], start=0)
    return df.join(files, SRC_FILE, "left").withColumn(
        ROW_ID,
        (F.shiftleft(F.col("__file_no").cast("bigint"), _ROW_BITS) + F.col(SRC_ROW) + F.lit(1)).cast("bigint"),
    ).drop("__file_no")
