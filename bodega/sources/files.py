"""Delimited text files: CSV with NA tokens, pipe-delimited feeds, JDBC tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bodega.functions.text import NA_TOKENS, null_tokens
from bodega.sources.tables import text_schema


def read_csv(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    na_tokens: Sequence[str] = NA_TOKENS,
    sep: str = ",",
) -> DataFrame:
    """CSV with a header, every field read as text; fields equal to an NA token
    become NULL. Spark's ``nullValue`` accepts one token, so the rest are mapped
    by an expression after the scan."""
    df = (
        spark.read.schema(text_schema(columns))
        .option("header", True)
        .option("sep", sep)
        .option("mode", "PERMISSIVE")
        .option("nullValue", None)
        .option("emptyValue", "")
        .csv(path)
    )
    return df.select(*[null_tokens(F.col(c), tuple(na_tokens)).alias(c) for c in columns])


def read_lines(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Physical lines of text files as (file_name, line_no, line), line numbers
    1-based within each file; lines split on ``\\n`` only, so a carriage
    return stays part of its line.

    Files are read in splits like any text input, so one very large file is
    still spread over many tasks. Each line is numbered within its split
    (rows of a split arrive in file order), and each split is shifted by the
    number of lines in the earlier splits of its file; that count table has
    one row per split, a size fixed by the file listing.
    """
    reader = spark.read.option("lineSep", "\n")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    raw = reader.text(path).select(
        F.col("_metadata.file_path").alias("__path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("__block"),
        F.monotonically_increasing_id().alias("__seq"),
        F.col("value").alias("line"),
    )
    split_key = ["__path", "__block"]
    numbered = raw.withColumn(
        "__in_split", F.row_number().over(Window.partitionBy(*split_key).orderBy("__seq"))
    )
    counts = raw.groupBy(*split_key).agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        *split_key,
        F.coalesce(
            F.sum("__n").over(
                Window.partitionBy("__path").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("__offset"),
    )
    return numbered.join(offsets, split_key).select(
        "file_name", (F.col("__offset") + F.col("__in_split")).cast("int").alias("line_no"), "line"
    )


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    lower: int,
    upper: int,
    partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Extract a database table in ``partitions`` parallel ranges of an integer
    column; rows outside [lower, upper] still land in the edge ranges."""
    return spark.read.jdbc(
        url,
        table,
        column=column,
        lowerBound=lower,
        upperBound=upper,
        numPartitions=partitions,
        properties=properties or {},
    )
