"""Normalized flight model: two catalogs, passengers, and one flight, booking,
payment and baggage row per cleaned record, with rejected rows quarantined.

Candidate rows that fail a check are set aside with reason codes instead of
aborting the load. A rejected flight also rejects its booking, payment and
baggage (``parent_rejected``); its passenger stays loaded. A passenger id
seen again after its first (smallest ``record_id``) row is a rejected row.

Record-level keys (flight, booking, payment and baggage ids) are the source
row identity, so one record's rows share one id and need no global numbering;
catalog keys are dense keys over the catalog members.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bodega.functions.math import bucketize, rounded_quotient
from bodega.functions.text import route_label
from bodega.operators.aggregate import share_of_total, top_k
from bodega.operators.dedupe import keep_first
from bodega.operators.keys import assign_keys
from bodega.operators.rowid import ROW_ID, SRC_FILE, SRC_ROW, with_row_id
from bodega.operators.validate import reason_list, too_long
from bodega.plans.flight_cleaning import CleanedFlights

# Target tables in load order (parents first).
TABLES: tuple[str, ...] = ("aerolineas", "aeropuertos", "pasajeros", "vuelos", "reservas", "pagos", "equipaje")

# Age bands of the passenger report: (low, high, label); anything else is "Mayor de 60".
AGE_BANDS = ((float("-inf"), 17.999999, "Menor de 18"), (18, 30, "18 - 30"), (31, 45, "31 - 45"), (46, 60, "46 - 60"))
AGE_BAND_DEFAULT = "Mayor de 60"


@dataclass(frozen=True)
class NormalizedModel:
    airlines: DataFrame
    airports: DataFrame
    passengers: DataFrame
    flights: DataFrame
    bookings: DataFrame
    payments: DataFrame
    baggage: DataFrame
    rejects: DataFrame
    member_rejects: DataFrame


def _order_key() -> list:
    return [F.col("record_id"), F.col(SRC_FILE), F.col(SRC_ROW)]


def airline_catalog(before_airport_drop: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(members, rejected members): one row per normalized airline code with the
    stripped name of its smallest ``record_id`` (smaller name on ties)."""
    rows = before_airport_drop.where(F.col("airline_code").isNotNull())
    first = keep_first(
        rows,
        ["airline_code"],
        [F.col("record_id"), F.isnull("airline_name"), F.col("airline_name")],
        ["airline_name"],
    )
    checked = first.withColumn(
        "reasons",
        reason_list(
            [
                (F.col("airline_name").isNull(), "missing:nombre_aerolinea"),
                (too_long("airline_code", 10), "too_long:codigo_aerolinea"),
                (too_long("airline_name", 100), "too_long:nombre_aerolinea"),
            ]
        ),
    )
    # Rows without a code would all be one member that has none.
    nameless = (
        before_airport_drop.where(F.col("airline_code").isNull())
        .groupBy("airline_code")
        .agg(F.min("airline_name").alias("airline_name"))
        .withColumn("reasons", F.array(F.lit("missing:codigo_aerolinea")))
    )
    checked = checked.unionByName(nameless)
    ok = F.size("reasons") == 0
    members = assign_keys(checked.where(ok).drop("reasons"), "airline_id", ["airline_code"])
    return members.select("airline_id", "airline_code", "airline_name"), checked.where(~ok)


def airport_catalog(clean: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(members, rejected members): one row per code seen as origin or destination."""
    codes = (
        clean.select(F.explode(F.array("origin_airport", "destination_airport")).alias("airport_code"))
        .where(F.col("airport_code").isNotNull())
        .distinct()
    )
    bad = too_long("airport_code", 10)
    members = assign_keys(codes.where(~bad), "airport_id", ["airport_code"])
    return members.select("airport_id", "airport_code"), codes.where(bad)


def _first_flags(rows: DataFrame, key: str, eligible: str) -> DataFrame:
    """Flag, per ``key``, the eligible row that sorts first by
    (record_id, source position), and whether an earlier eligible row exists.

    The winner per key is an aggregate (combined map-side), joined back on the
    key. It is also grouped by a hash of the key, so it has to be shuffled anew
    for the join: adaptive execution splits a hot key only in a join whose two
    sides both come from such a shuffle.
    """
    order = F.struct(*_order_key())
    winners = (
        rows.where(F.col(eligible))
        .groupBy(key, F.hash(key).alias("__h"))
        .agg(F.min(order).alias("__win"))
        .drop("__h")
    )
    return (
        rows.join(winners, key, "left")
        .withColumn("__is_first", F.coalesce(F.col(eligible) & (order == F.col("__win")), F.lit(False)))
        .withColumn("__after_first", F.coalesce(order > F.col("__win"), F.lit(False)))
        .drop("__win")
    )


def build_model(cleaned: CleanedFlights, stage=None) -> NormalizedModel:
    """Build every table of the model from the cleaned rows.

    ``stage(df, name)`` may store an intermediate frame and return it read
    back: the per-passenger and per-record frames each feed several tables,
    and storing them once keeps their joins from being recomputed per table.
    """
    stage = stage or (lambda df, name: df)
    clean = with_row_id(cleaned.clean)
    airlines, airline_rejects = airline_catalog(cleaned.before_airport_drop)
    airports, airport_rejects = airport_catalog(cleaned.clean)

    # Passengers: length checks first (a row that cannot load claims no key),
    # then the first remaining row per id loads and later rows are rejected.
    p = clean.withColumn(
        "__len",
        reason_list(
            [
                (too_long("passenger_nationality", 50), "too_long:nacionalidad"),
                (too_long("passenger_gender", 10), "too_long:genero"),
            ]
        ),
    ).withColumn("__fits", F.size("__len") == 0)
    p = _first_flags(p, "passenger_id", "__fits")
    p = p.withColumn(
        "reasons",
        F.array_sort(
            F.array_distinct(
                F.concat(
                    F.col("__len"),
                    F.array_compact(F.array(F.when(~F.col("__is_first") & F.col("__after_first"), F.lit("duplicate_passenger")))),
                )
            )
        ),
    )
    # A row that fits but lost to an earlier twin (same order key) is a duplicate as well.
    p = p.withColumn(
        "reasons",
        F.when(F.col("__fits") & ~F.col("__is_first") & (F.size("reasons") == 0), F.array(F.lit("duplicate_passenger"))).otherwise(F.col("reasons")),
    )
    p = stage(
        p.select("record_id", "passenger_id", "passenger_gender", "passenger_age", "passenger_nationality", "reasons", "__is_first"),
        "passenger_candidates",
    )
    passengers = p.where(F.col("__is_first")).select(
        "passenger_id",
        F.col("passenger_gender").alias("gender"),
        F.col("passenger_age").alias("age"),
        F.col("passenger_nationality").alias("nationality"),
        F.lit(None).cast("string").alias("passenger_uuid"),
    )
    passenger_rejects = p.where(~F.col("__is_first")).select(
        F.lit("pasajeros").alias("table_name"), "record_id", "reasons"
    )

    # Flights: one per clean row, with catalog keys.
    al = airlines.select(F.col("airline_code").alias("__al_code"), "airline_id")
    org = airports.select(F.col("airport_code").alias("__org_code"), F.col("airport_id").alias("origin_airport_id"))
    dst = airports.select(F.col("airport_code").alias("__dst_code"), F.col("airport_id").alias("destination_airport_id"))
    f = (
        clean.join(al, clean["airline_code"] == al["__al_code"], "left")
        .join(org, F.col("origin_airport") == org["__org_code"], "left")
        .join(dst, F.col("destination_airport") == dst["__dst_code"], "left")
        .drop("__al_code", "__org_code", "__dst_code")
    )
    f = f.withColumn(
        "__flight_reasons",
        reason_list(
            [
                (F.col("duration_min").isNull(), "missing_duration"),
                (too_long("aircraft_type", 50), "too_long:aircraft_type"),
                (too_long("flight_number", 20), "too_long:flight_number"),
                (too_long("status", 50), "too_long:status"),
                (F.col("airline_id").isNull(), "missing_airline"),
                (F.col("origin_airport_id").isNull() | F.col("destination_airport_id").isNull(), "missing_airport"),
            ]
        ),
    )
    flight_ok = F.size("__flight_reasons") == 0

    # Bookings: the passenger must be loaded; the flight must be loaded. Few passengers are
    # not, so they are stored and looked up instead of the loaded ones: a table of known
    # small size is broadcast, and the records need no shuffle.
    absent = stage(
        p.groupBy(F.col("passenger_id").alias("__pid")).agg(F.bool_or("__is_first").alias("__any")).where("NOT __any").select("__pid"),
        "absent_passengers",
    ).withColumn("__absent", F.lit(True))
    f = f.join(absent, f["passenger_id"] == absent["__pid"], "left").drop("__pid")
    f = f.withColumn(
        "__booking_reasons",
        reason_list(
            [
                (~flight_ok, "parent_rejected"),
                (too_long("seat", 10), "too_long:seat"),
                (too_long("cabin_class", 20), "too_long:clase_cabina"),
                (too_long("sales_channel", 50), "too_long:canal_venta"),
                (F.col("__absent").isNotNull() | F.col("passenger_id").isNull(), "missing_passenger"),
            ]
        ),
    )
    booking_ok = F.size("__booking_reasons") == 0
    f = f.withColumn(
        "__payment_reasons",
        reason_list(
            [
                (~booking_ok, "parent_rejected"),
                (too_long("payment_method", 50), "too_long:metodo_pago"),
                (too_long("currency", 10), "too_long:moneda"),
            ]
        ),
    ).withColumn("__baggage_reasons", reason_list([(~booking_ok, "parent_rejected")]))

    f = stage(f, "record_candidates")
    flights = f.where(flight_ok).select(
        F.col(ROW_ID).alias("flight_id"), "record_id", "airline_id", "flight_number",
        "origin_airport_id", "destination_airport_id", "departure_datetime", "arrival_datetime",
        "duration_min", "status", "aircraft_type",
    )
    bookings = f.where(booking_ok).select(
        F.col(ROW_ID).alias("booking_id"), "passenger_id", F.col(ROW_ID).alias("flight_id"),
        "booking_datetime", "cabin_class", "seat", "sales_channel",
    )
    payments = f.where(F.size("__payment_reasons") == 0).select(
        F.col(ROW_ID).alias("payment_id"), F.col(ROW_ID).alias("booking_id"), "payment_method",
        "ticket_price", "currency", "ticket_price_usd_est",
    )
    baggage = f.where(F.size("__baggage_reasons") == 0).select(
        F.col(ROW_ID).alias("baggage_id"), F.col(ROW_ID).alias("booking_id"),
        F.coalesce(F.col("bags_total"), F.lit(0)).alias("total_bags"),
        F.coalesce(F.col("bags_checked"), F.lit(0)).alias("checked_bags"),
    )

    def rejected(table: str, reasons: str) -> DataFrame:
        return f.where(F.size(reasons) > 0).select(
            F.lit(table).alias("table_name"), "record_id", F.col(reasons).alias("reasons")
        )

    record_rejects = (
        passenger_rejects.unionByName(rejected("vuelos", "__flight_reasons"))
        .unionByName(rejected("reservas", "__booking_reasons"))
        .unionByName(rejected("pagos", "__payment_reasons"))
        .unionByName(rejected("equipaje", "__baggage_reasons"))
    )
    member_rejects = airline_rejects.select(
        F.lit("aerolineas").alias("table_name"), F.to_json(F.struct("airline_code", "airline_name")).alias("member"), "reasons"
    ).unionByName(
        airport_rejects.select(
            F.lit("aeropuertos").alias("table_name"), F.to_json(F.struct("airport_code")).alias("member"),
            F.array(F.lit("too_long:codigo_aeropuerto")).alias("reasons"),
        )
    )
    return NormalizedModel(airlines, airports, passengers, flights, bookings, payments, baggage, record_rejects, member_rejects)


def load_summary(tables: list[tuple[str, DataFrame]], rejects: DataFrame) -> DataFrame:
    """One row per table: rows loaded (counted on the stored table) and rows
    rejected (counted in the quarantine, which names the table)."""
    rejected = rejects.groupBy("table_name").agg(F.count(F.lit(1)).alias("rows_rejected"))
    loaded = None
    for i, (name, t) in enumerate(tables):
        c = t.agg(F.count(F.lit(1)).alias("rows_loaded")).select(
            F.lit(i).alias("__pos"), F.lit(name).alias("table_name"), "rows_loaded"
        )
        loaded = c if loaded is None else loaded.unionByName(c)
    return (
        loaded.join(F.broadcast(rejected), "table_name", "left")
        .orderBy("__pos")
        .select(
            "table_name",
            F.col("rows_loaded").cast("bigint"),
            F.coalesce(F.col("rows_rejected"), F.lit(0)).cast("bigint").alias("rows_rejected"),
        )
    )


# Reports over the normalized model.


def gender_distribution(m: NormalizedModel) -> DataFrame:
    counts = m.passengers.groupBy(F.col("gender").alias("genero")).agg(F.count(F.lit(1)).cast("bigint").alias("total"))
    return share_of_total(counts, "total", "porcentaje", scale=2).withColumn(
        "porcentaje", F.col("porcentaje").cast("decimal(10,2)")
    )


def _flights_with_airline(m: NormalizedModel) -> DataFrame:
    return m.flights.join(m.airlines.select("airline_id", "airline_name"), "airline_id")


def flights_by_airline(m: NormalizedModel) -> DataFrame:
    return (
        _flights_with_airline(m)
        .groupBy(F.col("airline_name").alias("nombre_aerolinea"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("total_vuelos"))
        .orderBy(F.desc("total_vuelos"), F.asc("nombre_aerolinea"))
    )


def top_destinations(m: NormalizedModel, k: int = 10) -> DataFrame:
    counts = (
        m.flights.join(m.airports, m.flights["destination_airport_id"] == m.airports["airport_id"])
        .groupBy(F.col("airport_code").alias("destino"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("total_vuelos"))
    )
    return top_k(counts, "total_vuelos", k, [F.asc("destino")])


def top_routes(m: NormalizedModel, k: int = 10) -> DataFrame:
    org = m.airports.select(F.col("airport_id").alias("origin_airport_id"), F.col("airport_code").alias("o"))
    dst = m.airports.select(F.col("airport_id").alias("destination_airport_id"), F.col("airport_code").alias("d"))
    counts = (
        m.flights.join(org, "origin_airport_id").join(dst, "destination_airport_id")
        .groupBy("o", "d")
        .agg(F.count(F.lit(1)).cast("bigint").alias("total_vuelos"))
        .select(route_label(F.col("o"), F.col("d")).alias("ruta"), "total_vuelos")
    )
    return top_k(counts, "total_vuelos", k, [F.asc("ruta")])


def duration_by_airline(m: NormalizedModel) -> DataFrame:
    return (
        _flights_with_airline(m)
        .groupBy(F.col("airline_name").alias("nombre_aerolinea"))
        .agg(
            F.round(F.avg(F.col("duration_min").cast("double")), 1).alias("duracion_promedio_min"),
            F.min("duration_min").alias("duracion_minima"),
            F.max("duration_min").alias("duracion_maxima"),
        )
        .orderBy(F.desc("duracion_promedio_min"), F.asc("nombre_aerolinea"))
    )


def age_band_distribution(m: NormalizedModel) -> DataFrame:
    band = bucketize(F.col("age"), AGE_BANDS, AGE_BAND_DEFAULT)
    return (
        m.passengers.groupBy(band.alias("rango_edad"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("total_pasajeros"), F.min("age").alias("__min_age"))
        .orderBy(F.asc_nulls_last("__min_age"), F.asc("rango_edad"))
        .drop("__min_age")
    )


def top_nationalities(m: NormalizedModel, k: int = 10) -> DataFrame:
    counts = m.passengers.groupBy(F.col("nationality").alias("nacionalidad")).agg(
        F.count(F.lit(1)).cast("bigint").alias("total_pasajeros")
    )
    return top_k(counts, "total_pasajeros", k, [F.asc_nulls_last("nacionalidad")])


def revenue_by_airline(m: NormalizedModel) -> DataFrame:
    usd = F.col("ticket_price_usd_est")
    # Payment -> booking -> flight: a payment loads only with its booking, and
    # a booking only with its flight, and all three carry the record's id, so
    # the path is one join of payments to flights on that id (one fact-sized
    # join instead of two).
    flights = m.flights.select(F.col("flight_id").alias("booking_id"), "airline_id")
    joined = m.payments.join(flights, "booking_id").join(
        m.airlines.select("airline_id", "airline_name"), "airline_id"
    )
    dec = "decimal(38,2)"
    return (
        joined.groupBy(F.col("airline_name").alias("nombre_aerolinea"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("total_boletos"),
            F.round(F.sum(usd), 2).cast(dec).alias("ingreso_total_usd"),
            rounded_quotient(F.sum(usd), F.count(usd)).alias("precio_promedio_usd"),
            F.round(F.min(usd), 2).cast(dec).alias("precio_minimo_usd"),
            F.round(F.max(usd), 2).cast(dec).alias("precio_maximo_usd"),
        )
        .orderBy(F.desc_nulls_last("ingreso_total_usd"), F.asc("nombre_aerolinea"))
    )
