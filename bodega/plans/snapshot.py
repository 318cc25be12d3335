"""Keyed run snapshots: one small Parquet row per request under
``<root>/carnet=<key>/run=<yyyyMMdd'T'HHmmss'Z'>``.

The key is both a column and a directory, so snapshots are read back with an
explicit string schema; otherwise a key such as ``007`` would come back as
the integer 7.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bodega.functions.text import strip_text
from bodega.sources.sinks import overwrite_partitions

SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("created_at_utc", T.StringType()),
        T.StructField("carnet", T.StringType()),
        T.StructField("run", T.StringType()),
    ]
)


def stamp_rows(df: DataFrame, key: str, at: str) -> DataFrame:
    """Attach the stripped key and the ISO-8601 UTC creation time of ``at``
    (a UTC wall-clock timestamp) with microseconds, plus its run label."""
    # Written from the text of the wall-clock time: formatting functions would
    # first place it in the session's time zone.
    text = F.col(at).cast("timestamp_ntz").cast("string")
    day, time, fraction = F.substring(text, 1, 10), F.substring(text, 12, 8), F.rpad(F.substring(text, 21, 6), 6, "0")
    return df.withColumns(
        {
            "carnet": strip_text(F.col(key)),
            "created_at_utc": F.concat(day, F.lit("T"), time, F.lit("."), fraction, F.lit("+00:00")),
            "run": F.concat(F.replace(day, F.lit("-")), F.lit("T"), F.replace(time, F.lit(":")), F.lit("Z")),
        }
    )


def snapshot_rows(requests: DataFrame) -> DataFrame:
    """One row per (key, run): the request with the latest time, then the
    larger request id. Requests without a usable key are skipped."""
    stamped = stamp_rows(requests, "carnet", "requested_at").where(
        F.col("carnet").isNotNull() & (F.col("carnet") != "")
    )
    latest = stamped.groupBy("carnet", "run").agg(
        F.max(F.struct("requested_at", "request_id", "created_at_utc")).alias("__last")
    )
    return latest.select("carnet", F.col("__last.created_at_utc").alias("created_at_utc"), "run")


def write_run_snapshots(rows: DataFrame, root: str) -> None:
    """Overwrite only the (key, run) folders being written; other runs stay.
    Rows are clustered by folder so each folder receives a single file."""
    overwrite_partitions(rows.repartition("carnet", "run"), root, ["carnet", "run"])


def read_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(SNAPSHOT_SCHEMA).parquet(root).select("carnet", "created_at_utc", "run")
