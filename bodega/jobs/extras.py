"""Snapshot export and approximate-aggregate jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bodega.jobs.dashboard import build_flight_dashboard_model
from bodega.jobs.flights import staged_cleaning
from bodega.plans import approx
from bodega.plans import snapshot as snap
from bodega.session import work_dir
from bodega.sources.tables import read_table


def export_key_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Write one snapshot per export request under its key and run folder,
    then read the snapshot root back with an explicit string schema."""
    target = work_dir(spark, root, "snapshots")
    snap.write_run_snapshots(snap.snapshot_rows(read_table(spark, root, "export_requests")), target)
    return snap.read_snapshots(spark, target)


def approx_distinct_passengers_by_airline(spark: SparkSession, root: str) -> DataFrame:
    clean = staged_cleaning(spark, root).clean
    return approx.approx_distinct(clean, "airline_code", "passenger_id", "passengers")


def approx_delay_percentiles_by_airline(spark: SparkSession, root: str) -> DataFrame:
    f = build_flight_dashboard_model(spark, root)
    return approx.approx_percentiles(f, "airline_name", "delay_min", {"p50": 0.5, "p90": 0.9, "p99": 0.99})


def approx_age_median(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_median_age(staged_cleaning(spark, root).after_null_drop)


def calendar_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Calendar rebuilt by rule over the span of the stored calendar table;
    it must reproduce that table exactly (ISO week, Monday = 0)."""
    from bodega.plans.calendar import calendar_like

    return calendar_like(read_table(spark, root, "calendar_days"))
