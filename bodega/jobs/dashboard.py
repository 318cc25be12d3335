"""Dashboard jobs: the flat dashboard fact and its measures and KPIs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bodega.jobs.star import star_cleaned_rows
from bodega.plans import dashboard as d


def build_flight_dashboard_model(spark: SparkSession, root: str) -> DataFrame:
    return d.dashboard_model(star_cleaned_rows(spark, root))


def flight_status_by_route(spark: SparkSession, root: str) -> DataFrame:
    """Drill-down of the dashboard to routes and months."""
    return d.status_by_route(star_cleaned_rows(spark, root))


def _f(spark: SparkSession, root: str) -> DataFrame:
    return build_flight_dashboard_model(spark, root)


def total_flights_by_airline_year(spark: SparkSession, root: str) -> DataFrame:
    return d.total_flights_by_airline_year(_f(spark, root))


def total_revenue_by_airline_year(spark: SparkSession, root: str) -> DataFrame:
    return d.total_revenue_by_airline_year(_f(spark, root))


def average_delay_by_airline(spark: SparkSession, root: str) -> DataFrame:
    return d.average_delay_by_airline(_f(spark, root))


def on_time_rate_by_airline(spark: SparkSession, root: str) -> DataFrame:
    return d.on_time_rate_by_airline(_f(spark, root))


def revenue_per_flight_by_cabin(spark: SparkSession, root: str) -> DataFrame:
    return d.revenue_per_flight_by_cabin(_f(spark, root))


def punctuality_vs_target(spark: SparkSession, root: str) -> DataFrame:
    return d.punctuality_vs_target(_f(spark, root))


def flights_by_airline_status(spark: SparkSession, root: str) -> DataFrame:
    return d.flights_by_airline_status(_f(spark, root))


def revenue_by_period(spark: SparkSession, root: str) -> DataFrame:
    return d.revenue_by_period(_f(spark, root))


def cabin_share(spark: SparkSession, root: str) -> DataFrame:
    return d.cabin_share(_f(spark, root))


def destination_ranking(spark: SparkSession, root: str) -> DataFrame:
    return d.destination_ranking(_f(spark, root))


def summary_cards(spark: SparkSession, root: str) -> DataFrame:
    return d.summary_cards(_f(spark, root))


def sliced_summary_cards(spark: SparkSession, root: str) -> DataFrame:
    """Summary cards for departure year 2024 and no airline filter."""
    return d.sliced_summary_cards(_f(spark, root), year=2024, airlines=None)


def revenue_growth_by_airline(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue per airline against the month before and the year before."""
    return d.revenue_growth(_f(spark, root))


def booking_curve_by_cabin(spark: SparkSession, root: str) -> DataFrame:
    """How far ahead each cabin class is booked, and at what price."""
    return d.booking_curve(star_cleaned_rows(spark, root).clean)
