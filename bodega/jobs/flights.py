"""Flight jobs: cleaning, the normalized model and its reports.

The cleaned rows are stored once; loads build every table from that stored copy
and write the tables; report jobs read the stored tables, running the load
first when no current load exists for the same input files and code.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bodega.operators.dedupe import keep_first
from bodega.operators.validate import column_checks, duplicate_keys
from bodega.plans import flight_cleaning as fc
from bodega.plans import flight_model as fm
from bodega.session import ensure_loaded, input_signature, work_dir
from bodega.sources.sinks import add_column, full_refresh, stage_in, write_table
from bodega.sources.tables import table_path

RAW_TABLE = "flight_records_raw"


def _cleaned_load(spark: SparkSession, root: str, force: bool = False) -> str:
    """Folder of the cleaned rows (before the airport drop), which are stored once for
    both models: queries over them need no load of a model."""
    path = table_path(root, RAW_TABLE)

    def load(folder: str) -> None:
        cleaned = fc.clean_flights(fc.read_raw_flights(spark, path))
        write_table(cleaned.before_airport_drop, f"{folder}/before_airport_drop")

    return ensure_loaded(spark, work_dir(spark, root, "cleaned_flights"), input_signature(spark, [path]), load, force)


def staged_cleaning(spark: SparkSession, root: str, force: bool = False) -> fc.CleanedFlights:
    """Cleaned rows as stored (cleaned first when missing or stale, or if ``force`` is
    set), so queries over cleaned records do not repeat the cleaning."""
    before = spark.read.parquet(f"{_cleaned_load(spark, root, force)}/before_airport_drop")
    clean = before.dropna(subset=list(fc.REQUIRED_AIRPORTS))
    raw = fc.read_raw_flights(spark, table_path(root, RAW_TABLE))
    return fc.CleanedFlights(raw=raw, after_null_drop=fc.drop_missing(raw, fc.REQUIRED_FIRST), before_airport_drop=before, clean=clean)


def clean_flight_records(spark: SparkSession, root: str) -> DataFrame:
    """Typed, cleaned flight records."""
    return fc.clean_records(staged_cleaning(spark, root))


def cleaning_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows before cleaning, after the null drops, after the airport drop."""
    return fc.cleaning_row_counts(staged_cleaning(spark, root))


def gender_value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Recoded gender frequencies after the star cleaning's null drops."""
    return fc.gender_value_counts(fc.read_raw_flights(spark, table_path(root, RAW_TABLE)))


# Column rules of the normalized model: required columns and maximum lengths.
REQUIRED_COLUMNS = ("airline_code", "airline_name", "origin_airport", "destination_airport", "passenger_id", "duration_min")
MAX_LENGTHS = {
    "airline_code": 10, "airline_name": 100, "origin_airport": 10, "destination_airport": 10,
    "passenger_id": 50, "passenger_gender": 10, "passenger_nationality": 50, "flight_number": 20,
    "status": 50, "aircraft_type": 50, "cabin_class": 20, "seat": 10, "sales_channel": 50,
    "payment_method": 50, "currency": 10,
}


def flight_column_checks(spark: SparkSession, root: str) -> DataFrame:
    """Violations of the normalized model's required columns and lengths."""
    return column_checks(staged_cleaning(spark, root).clean, REQUIRED_COLUMNS, MAX_LENGTHS)


def duplicate_key_report(spark: SparkSession, root: str) -> DataFrame:
    """Record ids and passenger ids that repeat among cleaned records."""
    clean = staged_cleaning(spark, root).clean
    return duplicate_keys(clean, "record_id", "record_id").unionByName(
        duplicate_keys(clean, "passenger_id", "record_id")
    )


def airline_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Airline codes with several name spellings and the name the catalog keeps."""
    rows = staged_cleaning(spark, root).before_airport_drop.where(F.col("airline_code").isNotNull())
    variants = (
        rows.where(F.col("airline_name").isNotNull())
        .groupBy("airline_code")
        .agg(F.count_distinct("airline_name").cast("bigint").alias("variants"))
        .where(F.col("variants") >= 2)
    )
    first = keep_first(
        rows, ["airline_code"], [F.col("record_id"), F.isnull("airline_name"), F.col("airline_name")], ["airline_name"]
    )
    return variants.join(first, "airline_code", "left").select(
        "airline_code", "variants", F.col("airline_name").alias("kept_name")
    )


# The normalized load.

PASSENGER_SCHEMA = T.StructType(
    [
        T.StructField("passenger_id", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("nationality", T.StringType()),
        T.StructField("passenger_uuid", T.StringType()),
    ]
)


def _write_normalized(spark: SparkSession, root: str, target: str, force: bool) -> None:
    model = fm.build_model(staged_cleaning(spark, root, force), stage_in(spark, f"{target}/_staging"))
    full_refresh(
        spark,
        [
            ("aerolineas", model.airlines),
            ("aeropuertos", model.airports),
            ("pasajeros", model.passengers.drop("passenger_uuid")),
            ("vuelos", model.flights),
            ("reservas", model.bookings),
            ("pagos", model.payments),
            ("equipaje", model.baggage),
            ("rechazos", model.rejects),
            ("rechazos_catalogo", model.member_rejects),
        ],
        target,
    )
    # The passenger UUID column is added after the first load; rows written
    # before the change read NULL in it.
    table = "bodega_pasajeros_" + hashlib.sha1(target.encode()).hexdigest()
    add_column(spark, table, f"{target}/pasajeros", "passenger_uuid", "string")


def stored_model(spark: SparkSession, target: str) -> fm.NormalizedModel:
    def t(name: str) -> DataFrame:
        return spark.read.parquet(f"{target}/{name}")

    return fm.NormalizedModel(
        airlines=t("aerolineas"),
        airports=t("aeropuertos"),
        passengers=spark.read.schema(PASSENGER_SCHEMA).parquet(f"{target}/pasajeros"),
        flights=t("vuelos"),
        bookings=t("reservas"),
        payments=t("pagos"),
        baggage=t("equipaje"),
        rejects=t("rechazos"),
        member_rejects=t("rechazos_catalogo"),
    )


def _normalized_load(spark: SparkSession, root: str, force: bool = False) -> str:
    """Folder of the normalized load, which runs first if it is missing or stale."""
    signature = input_signature(spark, [table_path(root, RAW_TABLE)])
    target = work_dir(spark, root, "normalized")
    return ensure_loaded(spark, target, signature, lambda folder: _write_normalized(spark, root, folder, force), force)


def normalized_model(spark: SparkSession, root: str) -> fm.NormalizedModel:
    """The stored normalized model, loading it first if it is missing or stale."""
    return stored_model(spark, _normalized_load(spark, root))


def _normalized_summary(spark: SparkSession, m: fm.NormalizedModel) -> DataFrame:
    tables = [
        ("aerolineas", m.airlines), ("aeropuertos", m.airports), ("pasajeros", m.passengers),
        ("vuelos", m.flights), ("reservas", m.bookings), ("pagos", m.payments), ("equipaje", m.baggage),
    ]
    rejects = m.rejects.select("table_name").unionByName(m.member_rejects.select("table_name"))
    return fm.load_summary(tables, rejects)


def load_flight_normalized_model(spark: SparkSession, root: str) -> DataFrame:
    """Clean the flight file and fully refresh the seven normalized tables
    (parents first) plus the quarantine; one row per table with loaded and
    rejected counts. Every check runs before a table is written, and a rerun
    replaces every table."""
    return _normalized_summary(spark, stored_model(spark, _normalized_load(spark, root, force=True)))


def airline_catalog(spark: SparkSession, root: str) -> DataFrame:
    return normalized_model(spark, root).airlines


def airport_catalog(spark: SparkSession, root: str) -> DataFrame:
    return normalized_model(spark, root).airports


def passenger_table(spark: SparkSession, root: str) -> DataFrame:
    return normalized_model(spark, root).passengers


def flight_table(spark: SparkSession, root: str) -> DataFrame:
    return normalized_model(spark, root).flights


def booking_table(spark: SparkSession, root: str) -> DataFrame:
    return normalized_model(spark, root).bookings


def payment_table(spark: SparkSession, root: str) -> DataFrame:
    return normalized_model(spark, root).payments


def baggage_table(spark: SparkSession, root: str) -> DataFrame:
    return normalized_model(spark, root).baggage


def flight_reject_report(spark: SparkSession, root: str) -> DataFrame:
    return normalized_model(spark, root).rejects


def gender_distribution(spark: SparkSession, root: str) -> DataFrame:
    return fm.gender_distribution(normalized_model(spark, root))


def flights_by_airline(spark: SparkSession, root: str) -> DataFrame:
    return fm.flights_by_airline(normalized_model(spark, root))


def top_destinations(spark: SparkSession, root: str) -> DataFrame:
    return fm.top_destinations(normalized_model(spark, root))


def top_routes(spark: SparkSession, root: str) -> DataFrame:
    return fm.top_routes(normalized_model(spark, root))


def duration_by_airline(spark: SparkSession, root: str) -> DataFrame:
    return fm.duration_by_airline(normalized_model(spark, root))


def age_band_distribution(spark: SparkSession, root: str) -> DataFrame:
    return fm.age_band_distribution(normalized_model(spark, root))


def top_nationalities(spark: SparkSession, root: str) -> DataFrame:
    return fm.top_nationalities(normalized_model(spark, root))


def revenue_by_airline(spark: SparkSession, root: str) -> DataFrame:
    return fm.revenue_by_airline(normalized_model(spark, root))
