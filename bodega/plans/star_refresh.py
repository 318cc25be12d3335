"""Later deliveries of the flight file, added to a stored booking star.

The file arrives in ascending ranges of record ids, all copies of a record
together. State kept under one folder:

* ``rows/delivery=<n>``  typed rows of each delivery, with missing ages and sales
  channels left open;
* ``star/<n>/...``       the star as of each delivery;
* ``done/version=<n>``   the largest record id, written when delivery n is finished.

A delivery is parsed and cleaned once. What it changes in earlier rows follows from
the stored ones: the median age and the most frequent channel fill the open values
anew, and every row is looked up again among the members, so that facts load once
their member exists. Members keep their keys; only dates are numbered in their
order. Rows up to the largest finished id are skipped, so repeating a delivery, or
running it again after a stop, changes nothing.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bodega.functions.text import GENDER_MAP_STAR, recode
from bodega.operators.rowid import SRC_FILE, SRC_ROW
from bodega.plans import booking_star as bs
from bodega.plans import flight_cleaning as fc
from bodega.plans.incremental import keep_keys
from bodega.sources.sinks import full_refresh, read_stored, stage_in, write_table


def open_rows(raw: DataFrame) -> DataFrame:
    """Typed rows of the star's cleaning before missing ages and channels are filled."""
    kept = fc.drop_missing(raw, fc.REQUIRED_FIRST).withColumns(
        {"passenger_gender": recode(F.col("passenger_gender"), GENDER_MAP_STAR), "passenger_age": fc.age_in_years()}
    )
    return fc.type_row(kept).select(*fc.CLEAN_COLUMNS, SRC_FILE, SRC_ROW)


def fill_open(rows: DataFrame) -> DataFrame:
    """The cleaned records: open values filled from all ``rows``, rows without an airport dropped."""
    fill = rows.agg(F.median("passenger_age").alias("__age"), F.mode("sales_channel", deterministic=True).alias("__channel"))
    filled = rows.crossJoin(F.broadcast(fill)).withColumns(
        {
            "passenger_age": F.coalesce("passenger_age", "__age").cast("int"),
            "sales_channel": F.coalesce("sales_channel", "__channel"),
        }
    )
    return fc.drop_missing(filled.drop("__age", "__channel"), fc.REQUIRED_AIRPORTS)


def stored_star(spark: SparkSession, folder: str) -> bs.BookingStar:
    names = (*bs.TABLES, "Fact_Reservas_rechazos", "Dim_rechazos")
    return bs.BookingStar(*(spark.read.parquet(f"{folder}/{name}") for name in names))


def add_delivery(spark: SparkSession, base: str, raw: DataFrame) -> bs.BookingStar:
    """Add the rows of ``raw`` (as :func:`flight_cleaning.read_raw_flights` gives them)
    whose record id is above all earlier ones, and return the star over all rows."""
    done = read_stored(spark, f"{base}/done", "last_record bigint, version int")
    last = done.orderBy(F.desc("version")).head()
    version = last.version + 1 if last else 1
    new = open_rows(raw)
    if last:
        new = new.where(F.col("record_id") > last.last_record)
    write_table(new, f"{base}/rows/delivery={version}")
    stored = spark.read.parquet(f"{base}/rows/delivery={version}")
    top = stored.agg(F.max("record_id")).head()[0]
    if last and top is None:
        return stored_star(spark, f"{base}/star/{last.version}")

    rows = spark.read.parquet(f"{base}/rows").where(F.col("delivery") <= version).drop("delivery")
    folder = f"{base}/star/{version}"
    stage = stage_in(spark, f"{folder}/_staging")
    clean = stage(fill_open(rows), "cleaned")
    dims = bs.build_dimensions(clean, stage)
    if last:
        # Flights are numbered as they are first seen, so later ones never move them.
        before = stored_star(spark, f"{base}/star/{last.version}")
        dims = replace(
            dims,
            routes=keep_keys(dims.routes, before.routes, ["origin_airport", "destination_airport"], "route_id"),
            payments=keep_keys(dims.payments, before.payments, ["sales_channel", "payment_method", "currency"], "payment_id"),
        )
    tables = (dims.passengers, dims.flights, dims.routes, dims.payments, dims.dates, dims.member_rejects)
    written = full_refresh(spark, list(zip((*bs.TABLES[:5], "Dim_rechazos"), tables, strict=True)), folder)
    looked_up = stage(bs.look_up_keys(clean, bs.StarDimensions(*written.values())), "looked_up")
    fact, rejects = bs.split_fact(looked_up, stage)
    full_refresh(spark, [("Fact_Reservas", fact), ("Fact_Reservas_rechazos", rejects)], folder)
    log = spark.createDataFrame([(max(top or 0, last.last_record if last else 0),)], "last_record bigint")
    write_table(log.coalesce(1), f"{base}/done/version={version}")
    return stored_star(spark, folder)
