"""Booking-star jobs: the star load, its tables and quarantine."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bodega.jobs.flights import RAW_TABLE, staged_cleaning
from bodega.plans import booking_star as bs
from bodega.plans import flight_cleaning as fc
from bodega.plans import star_refresh
from bodega.plans.flight_model import load_summary
from bodega.session import ensure_loaded, input_signature, state_dir, work_dir
from bodega.sources.sinks import full_refresh, stage_in
from bodega.sources.tables import table_path

log = logging.getLogger(__name__)

DIMENSIONS = ("Dim_Passenger", "Dim_Flight", "Dim_Route", "Dim_Payment", "Dim_Date")


def _write_star(spark: SparkSession, root: str, target: str, force: bool) -> None:
    """Take the stored cleaned rows, write the dimensions, look up every row's keys once in
    the stored dimensions (so fact keys are exactly the stored members), and write
    the fact and its quarantine from the stored result."""
    stage = stage_in(spark, f"{target}/_staging")
    staged = star_cleaned_rows(spark, root, force)
    dims = bs.build_dimensions(staged.clean, stage)
    written = full_refresh(
        spark,
        [
            ("Dim_Passenger", dims.passengers),
            ("Dim_Flight", dims.flights),
            ("Dim_Route", dims.routes),
            ("Dim_Payment", dims.payments),
            ("Dim_Date", dims.dates),
            ("Dim_rechazos", dims.member_rejects),
        ],
        target,
    )
    stored = bs.StarDimensions(
        written["Dim_Passenger"], written["Dim_Flight"], written["Dim_Route"],
        written["Dim_Payment"], written["Dim_Date"], written["Dim_rechazos"],
    )
    fact, rejects = bs.split_fact(stage(bs.look_up_keys(staged.clean, stored), "looked_up"), stage)
    full_refresh(spark, [("Fact_Reservas", fact), ("Fact_Reservas_rechazos", rejects)], target)


def _star_load(spark: SparkSession, root: str, force: bool = False) -> str:
    """Folder of the star load, which runs first if it is missing or stale."""
    signature = input_signature(spark, [table_path(root, RAW_TABLE)])
    target = work_dir(spark, root, "booking_star")
    return ensure_loaded(spark, target, signature, lambda folder: _write_star(spark, root, folder, force), force)


def stored_star(spark: SparkSession, target: str) -> bs.BookingStar:
    def t(name: str) -> DataFrame:
        return spark.read.parquet(f"{target}/{name}")

    return bs.BookingStar(
        t("Dim_Passenger"), t("Dim_Flight"), t("Dim_Route"), t("Dim_Payment"), t("Dim_Date"),
        t("Fact_Reservas"), t("Fact_Reservas_rechazos"), t("Dim_rechazos"),
    )


def star(spark: SparkSession, root: str) -> bs.BookingStar:
    """The stored booking star, loading it first if missing or stale."""
    return stored_star(spark, _star_load(spark, root))


def star_cleaned_rows(spark: SparkSession, root: str, force: bool = False) -> fc.CleanedFlights:
    """The stored cleaned rows with the star's recoding of genders."""
    return fc.recode_for_star(staged_cleaning(spark, root, force))


def _summary(s: bs.BookingStar) -> DataFrame:
    tables = [
        ("Dim_Passenger", s.passengers), ("Dim_Flight", s.flights), ("Dim_Route", s.routes),
        ("Dim_Payment", s.payments), ("Dim_Date", s.dates), ("Fact_Reservas", s.fact),
    ]
    rejects = s.member_rejects.select("table_name").unionByName(
        s.rejects.select(F.lit("Fact_Reservas").alias("table_name"))
    )
    return load_summary(tables, rejects)


def load_flight_star(spark: SparkSession, root: str) -> DataFrame:
    """Clean with non-binary recoding, write five dimensions and then the
    booking fact with its quarantine (full refresh); one row per star table
    with loaded and rejected counts, which are also logged."""
    summary = _summary(stored_star(spark, _star_load(spark, root, force=True)))
    for row in summary.collect():
        log.info("%s: %d loaded, %d rejected", row.table_name, row.rows_loaded, row.rows_rejected)
    return summary


def reload_flight_star_after_stop(spark: SparkSession, root: str) -> DataFrame:
    """Finish a star load that stopped midway: a stopped load is never published, so
    it runs again and overwrites what it left, giving exactly the rows of one
    uninterrupted load. A completed, current load is kept as it is."""
    s = star(spark, root)
    return _summary(s)


def refresh_flight_star_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Add the records that no earlier run has seen to a star of its own, which
    equals one full load of the whole file; one row per star table as above."""
    raw = fc.read_raw_flights(spark, table_path(root, RAW_TABLE))
    return _summary(star_refresh.add_delivery(spark, state_dir(spark, root, "star_deliveries"), raw))


def passenger_dimension(spark: SparkSession, root: str) -> DataFrame:
    return star(spark, root).passengers


def flight_dimension(spark: SparkSession, root: str) -> DataFrame:
    return star(spark, root).flights


def route_dimension(spark: SparkSession, root: str) -> DataFrame:
    return star(spark, root).routes


def payment_dimension(spark: SparkSession, root: str) -> DataFrame:
    return star(spark, root).payments


def booking_date_dimension(spark: SparkSession, root: str) -> DataFrame:
    return star(spark, root).dates


def booking_fact(spark: SparkSession, root: str) -> DataFrame:
    return star(spark, root).fact


def booking_fact_rejects(spark: SparkSession, root: str) -> DataFrame:
    return star(spark, root).rejects
