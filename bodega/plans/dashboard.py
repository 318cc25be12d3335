"""Dashboard model and its measures.

The dashboard fact is flat: one row per star-cleaned record (cancelled and
diverted flights and records without duration included), carrying airline,
destination airport, cabin, passenger and departure-time attributes.
Measures are named aggregate columns evaluated under optional slicers
(one departure year and a set of airline names) applied before aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bodega.functions.math import safe_divide
from bodega.functions.text import route_label
from bodega.operators.aggregate import conditional_rate, rollup_levels, share_of_total
from bodega.plans.flight_cleaning import CleanedFlights

STATUSES = ("ON_TIME", "DELAYED", "CANCELLED", "DIVERTED")
CRITICAL_DELAY_MIN = 15
PUNCTUALITY_TARGET = 80.0


def dashboard_model(cleaned: CleanedFlights) -> DataFrame:
    d = F.to_date("departure_datetime")
    return cleaned.clean.select(
        "record_id",
        "airline_name",
        F.col("destination_airport").alias("airport_code"),
        "cabin_class",
        "status",
        "passenger_id",
        "passenger_gender",
        "passenger_age",
        "passenger_nationality",
        F.col("ticket_price_usd_est").cast("double").alias("price_usd"),
        "delay_min",
        d.alias("departure_date"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
    )


def status_by_route(cleaned: CleanedFlights) -> DataFrame:
    """Flights by status and on-time share per directed route and departure
    month, over the rows of the dashboard model."""

    def status(s: str) -> Column:
        return F.count_if(F.coalesce(F.col("status") == s, F.lit(False))).alias(s.lower())

    day = F.to_date("departure_datetime")
    counts = cleaned.clean.groupBy(
        "origin_airport", "destination_airport", F.year(day).alias("year"), F.month(day).alias("month")
    ).agg(F.count(F.lit(1)).alias("flights"), *(status(s) for s in STATUSES))
    return counts.select(
        "origin_airport", "destination_airport", route_label(F.col("origin_airport"), F.col("destination_airport")).alias("ruta"),
        "year", "month", "flights", *(s.lower() for s in STATUSES), (F.col("on_time") * 100 / F.col("flights")).alias("on_time_pct"),
    )


# Measures.


def total_flights() -> Column:
    return F.count(F.lit(1)).cast("bigint")


def total_revenue() -> Column:
    return F.sum("price_usd")


def average_delay() -> Column:
    return F.avg(F.col("delay_min").cast("double"))


def on_time_pct() -> Column:
    return conditional_rate(F.col("status") == "ON_TIME")


def revenue_per_flight() -> Column:
    """Revenue over all flights (a NULL price adds nothing but still counts)."""
    return safe_divide(F.sum("price_usd"), F.count(F.lit(1)).cast("double"), 0.0)


# Named measures of the dashboard (each a fresh aggregate column).
MEASURES = {
    "total_flights": total_flights,
    "total_revenue": total_revenue,
    "average_delay": average_delay,
    "on_time_pct": on_time_pct,
    "revenue_per_flight": revenue_per_flight,
}


def evaluate(
    f: DataFrame,
    by: Sequence[str] = (),
    measures: Sequence[str] = tuple(MEASURES),
    year: int | None = None,
    airlines: Sequence[str] | None = None,
) -> DataFrame:
    """Evaluate named measures grouped by any columns of the dashboard model,
    after the slicers (departure year, airline names) select the rows; with
    no grouping the result is one row, as a card shows it."""
    rows = slice_rows(f, year, airlines)
    aggs = [MEASURES[m]().alias(m) for m in measures]
    return rows.groupBy(*by).agg(*aggs) if by else rows.agg(*aggs)


def slice_rows(f: DataFrame, year: int | None = None, airlines: Sequence[str] | None = None) -> DataFrame:
    """Apply the slicers: a departure year and a set of airline names."""
    if year is not None:
        f = f.where(F.col("year") == year)
    if airlines:
        f = f.where(F.col("airline_name").isin(*airlines))
    return f


def total_flights_by_airline_year(f: DataFrame) -> DataFrame:
    return f.groupBy("airline_name", "year").agg(total_flights().alias("total_flights"))


def total_revenue_by_airline_year(f: DataFrame) -> DataFrame:
    return f.groupBy("airline_name", "year").agg(total_revenue().alias("total_revenue"))


def average_delay_by_airline(f: DataFrame, critical: float = CRITICAL_DELAY_MIN) -> DataFrame:
    return f.groupBy("airline_name").agg(average_delay().alias("avg_delay_min")).withColumn(
        "critical", F.coalesce(F.col("avg_delay_min") > critical, F.lit(False))
    )


def on_time_rate_by_airline(f: DataFrame) -> DataFrame:
    return f.groupBy("airline_name").agg(
        total_flights().alias("flights"),
        F.count_if(F.coalesce(F.col("status") == "ON_TIME", F.lit(False))).cast("bigint").alias("on_time"),
        on_time_pct().alias("on_time_pct"),
    )


def revenue_per_flight_by_cabin(f: DataFrame) -> DataFrame:
    return f.groupBy("cabin_class").agg(revenue_per_flight().alias("revenue_per_flight"))


def punctuality_vs_target(f: DataFrame, target: float = PUNCTUALITY_TARGET) -> DataFrame:
    """Per non-null year and overall (``is_total``), the on-time percentage
    against the target, with point and relative gaps and a red/green state."""
    rolled = f.rollup("year").agg(on_time_pct().alias("on_time_pct"), F.grouping_id().alias("__g"))
    rolled = rolled.where((F.col("__g") == 1) | F.col("year").isNotNull())
    pct = F.col("on_time_pct")
    return rolled.select(
        F.when(F.col("__g") == 0, F.col("year")).cast("int").alias("year"),
        (F.col("__g") == 1).alias("is_total"),
        pct.alias("on_time_pct"),
        F.lit(float(target)).alias("target"),
        (pct - F.lit(target)).alias("gap_points"),
        ((pct - F.lit(target)) / F.lit(target) * 100).alias("gap_relative_pct"),
        F.when(pct >= target, "green").otherwise("red").alias("state"),
    )


def flights_by_airline_status(f: DataFrame) -> DataFrame:
    """One wide row per airline: counts per status. Written as conditional
    counts (one aggregation pass) rather than ``pivot``, whose value
    discovery would need an extra job when values are not given."""
    return f.groupBy("airline_name").agg(
        *[
            F.count_if(F.coalesce(F.col("status") == s, F.lit(False))).cast("bigint").alias(s.lower())
            for s in STATUSES
        ]
    )


def revenue_by_period(f: DataFrame) -> DataFrame:
    g = f.withColumn("day", F.dayofmonth("departure_date"))
    return rollup_levels(g, ["year", "quarter", "month", "day"], {"revenue": total_revenue()})


def cabin_share(f: DataFrame) -> DataFrame:
    counts = f.groupBy("cabin_class").agg(total_flights().alias("flights"))
    return share_of_total(counts, "flights", "share", percent=False)


def destination_ranking(f: DataFrame, k: int | None = None) -> DataFrame:
    ranked = f.groupBy("airport_code").agg(total_flights().alias("flights")).orderBy(
        F.desc("flights"), F.asc_nulls_last("airport_code")
    )
    return ranked.limit(k) if k else ranked


def summary_cards(f: DataFrame) -> DataFrame:
    return f.agg(
        total_flights().alias("total_flights"),
        total_revenue().alias("total_revenue"),
        average_delay().alias("avg_delay_min"),
    )


def sliced_summary_cards(f: DataFrame, year: int | None = 2024, airlines: Sequence[str] | None = None) -> DataFrame:
    s = slice_rows(f, year, airlines)
    return s.agg(
        total_flights().alias("total_flights"),
        total_revenue().alias("total_revenue"),
        average_delay().alias("avg_delay_min"),
        F.coalesce(on_time_pct(), F.lit(0.0)).alias("on_time_pct"),
    )


def revenue_growth(f: DataFrame) -> DataFrame:
    """Monthly revenue per airline name, with its change in percent from the calendar
    month before and from the same month a year earlier.

    A change is NULL when the earlier month has no flights, or when its revenue is
    NULL or 0; a gap is never bridged.
    """
    monthly = f.where("departure_date IS NOT NULL").groupBy("airline_name", "year", "month").agg(total_revenue().alias("revenue"))

    def change(months: int) -> Column:
        # A range over the month's number finds exactly that month or nothing.
        earlier = F.expr(
            "max(revenue) OVER (PARTITION BY airline_name ORDER BY year * 12 + month "
            f"RANGE BETWEEN {months} PRECEDING AND {months} PRECEDING)"
        )
        return F.when(earlier != 0, (F.col("revenue") - earlier) * 100 / earlier)

    return monthly.select(
        "airline_name", "year", "month", "revenue", change(1).alias("month_change_pct"), change(12).alias("year_change_pct")
    )


def booking_curve(cleaned: DataFrame) -> DataFrame:
    """How many days before departure each cabin class is booked, at what mean price,
    and what share of its bookings was made by then. ``cleaned`` are typed records."""
    days = F.datediff(F.to_date("departure_datetime"), F.to_date("booking_datetime"))
    curve = cleaned.where("departure_datetime IS NOT NULL AND booking_datetime IS NOT NULL").groupBy(
        "cabin_class", days.alias("days_before")
    ).agg(F.count("*").alias("bookings"), F.avg(F.col("ticket_price_usd_est").cast("double")).alias("average_price_usd"))
    booked = F.expr("sum(bookings) OVER (PARTITION BY cabin_class ORDER BY days_before DESC)")
    total = F.expr("sum(bookings) OVER (PARTITION BY cabin_class)")
    return curve.withColumn("booked_pct", booked * 100 / total)
