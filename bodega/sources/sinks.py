"""Writers: full-refresh tables, partitioned summaries, keyed run snapshots."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Replace the table at ``path`` with ``df`` (a rerun replaces, never appends)."""
    # Ids and keys hardly repeat: only a codec with entropy coding makes them smaller.
    w = df.write.mode("overwrite").option("compression", "zstd")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def stage_in(spark: SparkSession, folder: str) -> Callable[[DataFrame, str], DataFrame]:
    """Function (df, name) that stores an intermediate frame under ``folder`` and
    returns it read back, so that tables built from it do not compute it again."""

    def stage(df: DataFrame, name: str) -> DataFrame:
        return full_refresh(spark, [(name, df)], folder)[name]

    return stage


def full_refresh(spark: SparkSession, tables: Sequence[tuple[str, DataFrame]], root: str,
                 partition_by: dict[str, Sequence[str]] | None = None) -> dict[str, DataFrame]:
    """Write tables in the given order (parents before children), each replacing
    its previous copy, and return them read back from storage.

    Every table is computed from inputs other than its own path, so an
    overwrite never deletes data that the same write is still reading.
    A load that stops midway is repaired by running it again.
    """
    partition_by = partition_by or {}
    out = {}
    for name, df in tables:
        path = f"{root}/{name}"
        write_table(df, path, partition_by.get(name, ()))
        # With its schema, because a partitioned table without rows has no file to tell it.
        out[name] = spark.read.schema(df.schema).parquet(path)
    return out


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace only the partitions present in ``df``; other partitions stay."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def read_if_stored(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The table at ``path``, or None if there is no such path. Any other error is raised."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``; an empty one if nothing has been written there."""
    empty = spark.createDataFrame([], schema)
    stored = read_if_stored(spark, path, schema)
    return empty if stored is None else stored.select(*empty.columns)


def add_column(spark: SparkSession, table: str, path: str, name: str, data_type: str) -> DataFrame:
    """Register the Parquet table at ``path`` under ``table`` and add a nullable
    column; rows written before the change read NULL in it."""
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{path}'")
    spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({name} {data_type})")
    return spark.table(table)


def append_rows(df: DataFrame, path: str) -> None:
    """Add rows to the table at ``path`` (the parallel writers commit together)."""
    df.write.mode("append").parquet(path)


def create_tables(spark: SparkSession, root: str, schemas: dict, replace: bool = True) -> None:
    """Create each named table empty and typed (``replace`` drops old rows)."""
    for name, schema in schemas.items():
        empty = spark.createDataFrame([], schema)
        empty.write.mode("overwrite" if replace else "ignore").parquet(f"{root}/{name}")
