"""Builders of raw flight rows for tests. Every value is made up for the tests."""

from __future__ import annotations

from bodega.plans.flight_cleaning import RAW_COLUMNS

BASE = {
    "record_id": "1", "airline_code": "AA", "airline_name": "Alpha Air", "flight_number": "AA100",
    "origin_airport": "AAA", "destination_airport": "BBB", "departure_datetime": "2024-03-04 10:00:00",
    "arrival_datetime": "2024-03-04 12:00:00", "booking_datetime": "2024-02-01 09:00:00",
    "duration_min": "120", "delay_min": "0", "status": "ON_TIME", "aircraft_type": "A320",
    "cabin_class": "ECONOMY", "seat": "1A", "passenger_id": "p-1", "passenger_gender": "M",
    "passenger_age": "30", "passenger_nationality": "Testland", "sales_channel": "WEB",
    "payment_method": "CARD", "ticket_price": "100.00", "currency": "USD",
    "ticket_price_usd_est": "100.00", "bags_total": "1", "bags_checked": "1",
}


def row(**overrides) -> dict:
    r = dict(BASE)
    r.update(overrides)
    return r


def write_raw(spark, rows: list[dict], path: str) -> str:
    """Write rows as a one-file Parquet table of all-text columns."""
    data = [tuple(r.get(c) for c in RAW_COLUMNS) for r in rows]
    schema = ", ".join(f"{c} string" for c in RAW_COLUMNS)
    spark.createDataFrame(data, schema).coalesce(1).write.mode("overwrite").parquet(path)
    return path
