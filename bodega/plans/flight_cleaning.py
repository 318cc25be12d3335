"""Cleaning of the raw flight-booking export into typed flight records.

The order of the steps changes results, so it is kept exactly:

1. drop rows missing nationality, seat or passenger id;
2. recode gender spellings;
3. fill missing ages with the exact interpolated median of the remaining ages
   (then truncate to int) and missing sales channels with the most frequent
   value (the smaller one on ties);
4. parse ticket prices (decimal comma or point, rounded half-even);
5. parse the three timestamps (year first, else day first, else month first);
6. strip and upper-case airline and airport codes, strip airline names;
7. drop rows missing the origin or destination airport.

The airline catalog is taken after step 6, so rows dropped at step 7 still
count, as do their ages for the median.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bodega.functions.parse import NUMERAL, parse_number, parse_timestamps, price, whole_number
from bodega.functions.text import GENDER_MAP, GENDER_MAP_STAR, NA_TOKENS, normalize_code, null_tokens, recode, strip_text
from bodega.operators.aggregate import value_counts
from bodega.operators.rowid import SRC_FILE, SRC_ROW, with_source_position
from bodega.sources.tables import text_schema

RAW_COLUMNS: tuple[str, ...] = (
    "record_id", "airline_code", "airline_name", "flight_number",
    "origin_airport", "destination_airport", "departure_datetime",
    "arrival_datetime", "booking_datetime", "duration_min", "delay_min",
    "status", "aircraft_type", "cabin_class", "seat", "passenger_id",
    "passenger_gender", "passenger_age", "passenger_nationality",
    "sales_channel", "payment_method", "ticket_price", "currency",
    "ticket_price_usd_est", "bags_total", "bags_checked",
)

# Output columns of the cleaned records, in order.
CLEAN_COLUMNS: tuple[str, ...] = RAW_COLUMNS

REQUIRED_FIRST = ("passenger_nationality", "seat", "passenger_id")
REQUIRED_AIRPORTS = ("origin_airport", "destination_airport")
TIMESTAMPS = ("departure_datetime", "arrival_datetime", "booking_datetime")


def read_raw_flights(spark: SparkSession, path: str) -> DataFrame:
    """Raw flight rows with every field as text, NA tokens as NULL, plus the
    source position of each row (see :mod:`bodega.operators.rowid`)."""
    df = spark.read.schema(text_schema(RAW_COLUMNS)).parquet(path)
    df = with_source_position(df)
    return df.select(
        *[null_tokens(F.col(c)).alias(c) for c in RAW_COLUMNS], SRC_FILE, SRC_ROW
    )


def drop_missing(df: DataFrame, cols) -> DataFrame:
    return df.dropna(subset=list(cols))


def age_in_years() -> Column:
    """Age as a number; one that no integer column can hold counts as missing."""
    age = parse_number(F.col("passenger_age"))
    return F.when(F.abs(age) < 2**31, age)


def imputation_values(df: DataFrame) -> DataFrame:
    """One row: exact median age and most frequent sales channel.

    Both are exact aggregates whose state holds one entry per distinct value
    (ages and channels have small domains), combined map-side.
    """
    return df.agg(
        F.median(age_in_years()).alias("__age_median"),
        F.mode(F.col("sales_channel"), deterministic=True).alias("__channel_mode"),
    )


def type_row(df: DataFrame) -> DataFrame:
    """Row-level typing shared by batch and streaming cleaning (steps 4-6 and
    the integer columns). Ages and channels are left for imputation."""
    integers = ("duration_min", "delay_min", "bags_total", "bags_checked")
    # Read as doubles by a projection of their own, so that each text is parsed once.
    numbers = {f"__number_{c}": parse_number(F.col(c)) for c in integers}
    numbers["__number_ticket_price"] = parse_number(F.translate(F.col("ticket_price"), ",", "."))
    df = df.withColumns(numbers)
    out = {
        **{c: whole_number(F.col(f"__number_{c}")) for c in integers},
        "record_id": F.when(F.col("record_id").rlike(r"^\s*\d+\s*$"), strip_text(F.col("record_id")).try_cast("bigint")),
        "airline_code": normalize_code(F.col("airline_code")),
        "airline_name": strip_text(F.col("airline_name")),
        "origin_airport": normalize_code(F.col("origin_airport")),
        "destination_airport": normalize_code(F.col("destination_airport")),
        "ticket_price": price(F.col("__number_ticket_price")),
        "ticket_price_usd_est": F.when(
            strip_text(F.col("ticket_price_usd_est")).rlike(NUMERAL),
            strip_text(F.col("ticket_price_usd_est")).try_cast("decimal(10,2)"),
        ),
    }
    return parse_timestamps(df.withColumns(out).drop(*numbers), TIMESTAMPS)


@dataclass(frozen=True)
class CleanedFlights:
    """The stages of the cleaning that other outputs depend on."""

    raw: DataFrame
    after_null_drop: DataFrame
    before_airport_drop: DataFrame
    clean: DataFrame


def clean_flights(raw: DataFrame, gender_map: Mapping[str, str] = GENDER_MAP) -> CleanedFlights:
    """Apply the cleaning sequence to raw rows (see the module docstring).

    ``clean`` keeps the source position columns; select ``CLEAN_COLUMNS`` for
    the published record layout.
    """
    step1 = drop_missing(raw, REQUIRED_FIRST)
    step2 = step1.withColumn("passenger_gender", recode(F.col("passenger_gender"), gender_map))
    fill = imputation_values(step1)
    step3 = (
        step2.crossJoin(F.broadcast(fill))
        .withColumn(
            "passenger_age",
            F.coalesce(age_in_years(), F.col("__age_median")).cast("int"),
        )
        .withColumn("sales_channel", F.coalesce(F.col("sales_channel"), F.col("__channel_mode")))
        .drop("__age_median", "__channel_mode")
    )
    typed = type_row(step3).select(*CLEAN_COLUMNS, SRC_FILE, SRC_ROW)
    clean = drop_missing(typed, REQUIRED_AIRPORTS)
    return CleanedFlights(raw=raw, after_null_drop=step1, before_airport_drop=typed, clean=clean)


def clean_star_flights(raw: DataFrame) -> CleanedFlights:
    """The booking-star variant: non-binary spellings also become NB."""
    return clean_flights(raw, GENDER_MAP_STAR)


def recode_for_star(cleaned: CleanedFlights) -> CleanedFlights:
    """The booking-star variant of rows that ``clean_flights`` cleaned: the spellings
    it left are recoded now, which gives the same rows as ``clean_star_flights``."""
    gender = recode(F.col("passenger_gender"), GENDER_MAP_STAR)
    before, clean = (df.withColumn("passenger_gender", gender) for df in (cleaned.before_airport_drop, cleaned.clean))
    return replace(cleaned, before_airport_drop=before, clean=clean)


def clean_records(cleaned: CleanedFlights) -> DataFrame:
    """The published cleaned-record layout."""
    return cleaned.clean.select(*CLEAN_COLUMNS)


def cleaning_row_counts(cleaned: CleanedFlights) -> DataFrame:
    """Rows before cleaning, after the null drops and after the airport drop."""
    def count(stage: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(stage).alias("stage"), "row_count"
        )

    return (
        count("loaded", cleaned.raw)
        .unionByName(count("after_null_drop", cleaned.after_null_drop))
        .unionByName(count("after_airport_drop", cleaned.clean))
    )


def gender_value_counts(raw: DataFrame) -> DataFrame:
    """Frequency of each recoded gender after the star cleaning's first two
    steps, largest first (null absent)."""
    step2 = drop_missing(raw, REQUIRED_FIRST).withColumn(
        "passenger_gender", recode(F.col("passenger_gender"), GENDER_MAP_STAR)
    )
    return value_counts(step2, "passenger_gender")


def _sql_na(col: str) -> str:
    tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in NA_TOKENS)
    return f"CASE WHEN {col} IN ({tokens}) THEN NULL ELSE {col} END"


def _sql_recode(col: str, mapping) -> str:
    whens = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in mapping.items())
    return f"CASE {col} {whens} ELSE {col} END"


# Reference SQL (DuckDB, over the raw table registered as flight_records_raw)
# for the recoded gender frequencies after the star cleaning's null drops.
GENDER_VALUE_COUNTS_SQL = f"""
WITH raw AS (
    SELECT {_sql_na('passenger_nationality')} AS nat, {_sql_na('seat')} AS seat,
           {_sql_na('passenger_id')} AS pid, {_sql_na('passenger_gender')} AS g
    FROM flight_records_raw
)
SELECT {_sql_recode('g', GENDER_MAP_STAR)} AS passenger_gender, count(*) AS n
FROM raw
WHERE nat IS NOT NULL AND seat IS NOT NULL AND pid IS NOT NULL AND g IS NOT NULL
GROUP BY 1
ORDER BY n DESC, passenger_gender
"""

# Reference SQL for the row counts of the cleaning stages.
CLEANING_ROW_COUNTS_SQL = f"""
WITH raw AS (
    SELECT {_sql_na('passenger_nationality')} AS nat, {_sql_na('seat')} AS seat,
           {_sql_na('passenger_id')} AS pid, {_sql_na('origin_airport')} AS org,
           {_sql_na('destination_airport')} AS dst
    FROM flight_records_raw
)
SELECT 'loaded' AS stage, count(*) AS row_count FROM raw
UNION ALL
SELECT 'after_null_drop', count(*) FROM raw WHERE nat IS NOT NULL AND seat IS NOT NULL AND pid IS NOT NULL
UNION ALL
SELECT 'after_airport_drop', count(*) FROM raw
WHERE nat IS NOT NULL AND seat IS NOT NULL AND pid IS NOT NULL AND org IS NOT NULL AND dst IS NOT NULL
"""
