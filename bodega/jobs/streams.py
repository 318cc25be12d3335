"""Streaming jobs: each runs its stream to the end of the available input
(restarting from its checkpoint) and returns the resulting table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bodega.jobs.flights import RAW_TABLE
from bodega.plans.sales_sources import SALE_COLUMNS
from bodega.session import state_dir
from bodega.sources.sinks import read_stored
from bodega.sources.tables import stream_parquet, table_path
from bodega.streaming import ingest


def stream_flight_landing(spark: SparkSession, root: str) -> DataFrame:
    base = state_dir(spark, root, "stream_flight_landing")
    raw = ingest.flight_stream(spark, table_path(root, RAW_TABLE))
    q = ingest.start_flight_landing(raw, f"{base}/table", f"{base}/_checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{base}/table").select(*ingest.LANDING_COLUMNS)


def stream_feed_ingest(spark: SparkSession, root: str) -> DataFrame:
    base = state_dir(spark, root, "stream_feed_ingest")
    lines = stream_parquet(spark, table_path(root, "maker_feed_lines"), "file_name string, line_no int, line string")
    q = ingest.start_feed_ingest(lines, f"{base}/rows", f"{base}/rejects", f"{base}/_checkpoint")
    q.awaitTermination()
    kinds = dict(SALE_COLUMNS)
    schema = ", ".join(f"{c} {kinds[c]}" for c in ingest.FEED_STREAM_COLUMNS)
    return read_stored(spark, f"{base}/rows", schema)


def stream_feed_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine table of the feed stream (runs the stream if needed)."""
    stream_feed_ingest(spark, root)
    base = state_dir(spark, root, "stream_feed_ingest")
    return read_stored(spark, f"{base}/rejects", "file_name string, line_no int, line string, reasons array<string>")


def stream_on_time_by_day(spark: SparkSession, root: str) -> DataFrame:
    base = state_dir(spark, root, "stream_on_time_by_day")
    raw = ingest.flight_stream(spark, table_path(root, RAW_TABLE))
    q = ingest.start_on_time_counts(raw, f"{base}/table", f"{base}/_checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{base}/table")
