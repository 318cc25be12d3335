"""Checks over flight records, price estimates and dashboard reports on hand-written rows."""

import datetime as dt
import random
import statistics
from decimal import Decimal

import pytest
from bodega.plans import dashboard
from bodega.plans.flight_cleaning import RAW_COLUMNS

WHOLE = {"passenger_nationality": "Guatemalan", "seat": "1A", "passenger_id": "p", "origin_airport": "GUA", "destination_airport": "MEX"}


def raw(spark, *rows):
    return spark.createDataFrame([tuple(r.get(c) for c in RAW_COLUMNS) for r in rows], ", ".join(f"{c} string" for c in RAW_COLUMNS))


CLEANED = (
    "record_id long, passenger_id string, departure_datetime timestamp_ntz, booking_datetime timestamp_ntz, duration_min int, status string, "
    "cabin_class string, origin_airport string, destination_airport string, currency string, ticket_price decimal(10,2), ticket_price_usd_est decimal(10,2)"
)


def cleaned(spark, *rows):
    names = [c.split()[0] for c in CLEANED.split(", ")]
    return spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows], CLEANED)


def tickets():
    """Made-up prices: 20 a ticket and a rate a minute for each class, with noise."""
    rng = random.Random(9)
    rate = {"ECONOMY": 0.5, "FIRST": 3.0, None: 1.0}
    rows = []
    for i in range(3000):
        cabin, minutes = rng.choice(list(rate)), rng.randrange(40, 600)
        price = (20 + rate[cabin] * minutes) * rng.uniform(0.8, 1.2)
        rows.append({
            "record_id": i, "cabin_class": cabin, "duration_min": minutes, "origin_airport": str(minutes // 100), "destination_airport": "X",
            "booking_datetime": dt.datetime(2024 + i % 2, 5, 1), "ticket_price_usd_est": Decimal(f"{price:.2f}"),
        })
    return rows


def test_revenue_growth(spark):
    def flight(airline, year, month, price):
        return (airline, dt.date(year, month, 3) if year else None, year, month, price)

    rows = [
        flight("A", 2023, 12, 100.0), flight("A", 2024, 1, 100.0), flight("A", 2024, 1, 50.0), flight("A", 2024, 3, 30.0), flight("A", 2024, 12, 0.0),
        flight("A", 2025, 1, 75.0), flight("B", 2024, 2, None), flight("B", 2024, 3, 5.0), flight(None, 2024, 1, 4.0), flight(None, 2024, 2, 1.0), flight("A", None, None, 9.0),
    ]
    f = spark.createDataFrame(rows, "airline_name string, departure_date date, year int, month int, price_usd double")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in dashboard.revenue_growth(f).collect()}
    assert got == {
        ("A", 2023, 12): (100.0, None, None), ("A", 2024, 1): (150.0, 50.0, None), ("A", 2024, 3): (30.0, None, None),
        ("A", 2024, 12): (0.0, None, -100.0), ("A", 2025, 1): (75.0, None, -50.0),
        ("B", 2024, 2): (None, None, None), ("B", 2024, 3): (5.0, None, None), (None, 2024, 1): (4.0, None, None), (None, 2024, 2): (1.0, -75.0, None),
    }


def test_booking_curve(spark):
    def booking(cabin, booked, price=None):
        return {"cabin_class": cabin, "booking_datetime": booked, "departure_datetime": dt.datetime(2024, 5, 10, 1), "ticket_price_usd_est": price and Decimal(price)}

    rows = [
        booking("FIRST", dt.datetime(2024, 5, 9, 23), "10"), booking("FIRST", dt.datetime(2024, 5, 9, 2), "20"), booking("FIRST", dt.datetime(2024, 5, 1)),
        booking("FIRST", dt.datetime(2024, 5, 11), "7"), booking(None, dt.datetime(2024, 5, 10, 5), "3"), booking("FIRST", None, "9"),
    ]
    got = {(r.cabin_class, r.days_before): (r.bookings, r.average_price_usd, r.booked_pct) for r in dashboard.booking_curve(cleaned(spark, *rows)).collect()}
    assert got == {("FIRST", 9): (1, None, 25.0), ("FIRST", 1): (2, 15.0, 75.0), ("FIRST", -1): (1, 7.0, 100.0), (None, 0): (1, 3.0, 100.0)}
