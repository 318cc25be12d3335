"""Flight cleaning, normalized model and booking star on small made-up rows."""

import os
from decimal import Decimal

from pyspark.sql import functions as F

from bodega.jobs import dashboard, flights, star
from bodega.plans import dashboard as d
from bodega.plans import flight_cleaning as fc
from bodega.plans import flight_model as fm
from bodega.session import work_dir
from tests.rawflights import row, write_raw


def cleaned(spark, rows, path, star=False):
    raw = fc.read_raw_flights(spark, write_raw(spark, rows, path))
    return fc.clean_star_flights(raw) if star else fc.clean_flights(raw)


def test_cleaning_order_and_imputation(spark, scratch_dir):
    rows = [
        row(record_id="1", passenger_age="30", sales_channel="WEB"),
        row(record_id="2", passenger_age="31", sales_channel="APP"),
        row(record_id="3", passenger_age="NA", sales_channel="WEB"),
        row(record_id="4", passenger_age=None, sales_channel="APP"),
        row(record_id="5", passenger_age="", sales_channel=None),
        row(record_id="6", passenger_nationality="NA"),  # NA token: dropped first
        row(record_id="7", origin_airport=None, passenger_age="100"),  # dropped last, still in the median
        row(record_id="8", seat=None),
    ]
    c = cleaned(spark, rows, scratch_dir + "/raw")
    counts = {r.stage: r.row_count for r in fc.cleaning_row_counts(c).collect()}
    assert counts == {"loaded": 8, "after_null_drop": 6, "after_airport_drop": 5}
    out = {r.record_id: r for r in fc.clean_records(c).collect()}
    # Median of 30, 31 and 100 is 31 (ages of dropped-later rows count).
    assert out[3].passenger_age == 31 and out[4].passenger_age == 31
    # Channels WEB, APP, WEB, APP, WEB (row 7 included): WEB is the mode.
    assert out[5].sales_channel == "WEB"


def test_mode_tie_takes_smaller_value_and_median_interpolates(spark, scratch_dir):
    rows = [
        row(record_id="1", passenger_age="30", sales_channel="WEB"),
        row(record_id="2", passenger_age="31", sales_channel="APP"),
        row(record_id="3", passenger_age=None, sales_channel=None),
    ]
    out = {r.record_id: r for r in fc.clean_records(cleaned(spark, rows, scratch_dir + "/raw")).collect()}
    assert out[3].sales_channel == "APP"
    assert out[3].passenger_age == 30  # 30.5 truncated


def test_airline_catalog_before_airport_drop(spark, scratch_dir):
    rows = [
        row(record_id="5", airline_code=" zz", airline_name=" Zeta ", origin_airport=None),
        row(record_id="9", airline_code="ZZ", airline_name="ZETA"),
        row(record_id="2", airline_code="AA", airline_name="Alpha Air"),
    ]
    c = cleaned(spark, rows, scratch_dir + "/raw")
    m = fm.build_model(c)
    names = {r.airline_code: r.airline_name for r in m.airlines.collect()}
    assert names == {"ZZ": "Zeta", "AA": "Alpha Air"}


def test_duplicate_passenger_and_missing_duration_cascade(spark, scratch_dir):
    rows = [
        row(record_id="1", passenger_id="p-1"),
        row(record_id="2", passenger_id="p-1", passenger_gender="f"),
        row(record_id="3", passenger_id="p-3", duration_min="N/A"),
        row(record_id="4", passenger_id="P-1"),  # upper case: another passenger
    ]
    m = fm.build_model(cleaned(spark, rows, scratch_dir + "/raw"))
    assert sorted(r.passenger_id for r in m.passengers.collect()) == ["P-1", "p-1", "p-3"]
    assert m.passengers.where("passenger_id = 'p-1'").head().gender == "M"
    rejects = sorted((r.table_name, r.record_id, tuple(r.reasons)) for r in m.rejects.collect())
    assert rejects == [
        ("equipaje", 3, ("parent_rejected",)),
        ("pagos", 3, ("parent_rejected",)),
        ("pasajeros", 2, ("duplicate_passenger",)),
        ("reservas", 3, ("parent_rejected",)),
        ("vuelos", 3, ("missing_duration",)),
    ]
    assert m.flights.count() == 3 and m.bookings.count() == 3
    assert m.payments.count() == 3 and m.baggage.count() == 3
    # Loaded plus rejected equals the candidates for every record-level table.
    for table, df in [("vuelos", m.flights), ("reservas", m.bookings), ("pagos", m.payments), ("equipaje", m.baggage)]:
        assert df.count() + m.rejects.where(F.col("table_name") == table).count() == 4


def test_exact_repeats_load_once_per_passenger(spark, scratch_dir):
    rows = [row(record_id="1"), row(record_id="1")]
    m = fm.build_model(cleaned(spark, rows, scratch_dir + "/raw"))
    assert m.passengers.count() == 1
    assert m.flights.count() == 2  # repeats give repeated flights
    assert m.flights.select("flight_id").distinct().count() == 2
    assert [tuple(r.reasons) for r in m.rejects.collect()] == [("duplicate_passenger",)]


def test_revenue_and_gender_reports(spark, scratch_dir):
    rows = [
        row(record_id="1", passenger_id="a", ticket_price_usd_est="10.005"),
        row(record_id="2", passenger_id="b", passenger_gender="nobinario", ticket_price_usd_est=None),
        row(record_id="3", passenger_id="c", passenger_gender="Femenino", ticket_price_usd_est="20.00"),
    ]
    m = fm.build_model(cleaned(spark, rows, scratch_dir + "/raw"))
    g = {r.genero: (r.total, r.porcentaje) for r in fm.gender_distribution(m).collect()}
    assert g == {"M": (1, Decimal("33.33")), "nobinario": (1, Decimal("33.33")), "F": (1, Decimal("33.33"))}
    r = fm.revenue_by_airline(m).head()
    assert r.total_boletos == 3
    assert r.ingreso_total_usd == Decimal("30.01")
    assert r.precio_minimo_usd == Decimal("10.01")


def test_dashboard_measures(spark):
    f = spark.createDataFrame(
        [("X", 2024, "ON_TIME", 10.0, 0, "ECONOMY"), ("X", 2024, None, None, 20, "ECONOMY")],
        "airline_name string, year int, status string, price_usd double, delay_min int, cabin_class string",
    )
    rpf = d.revenue_per_flight_by_cabin(f).head()
    assert rpf.revenue_per_flight == 5.0
    cards = d.sliced_summary_cards(f, 2024).head()
    assert (cards.total_flights, cards.total_revenue, cards.avg_delay_min, cards.on_time_pct) == (2, 10.0, 10.0, 50.0)
    empty = d.sliced_summary_cards(f, 1999).head()
    assert (empty.total_flights, empty.total_revenue, empty.on_time_pct) == (0, None, 0.0)


def test_punctuality_example(spark):
    rows = [("ON_TIME",)] * 7238 + [("DELAYED",)] * 2762
    f = spark.createDataFrame(rows, "status string").withColumn("year", F.lit(2024))
    out = {r.is_total: r for r in d.punctuality_vs_target(f).collect()}
    t = out[True]
    assert round(t.on_time_pct, 6) == 72.38
    assert round(t.gap_points, 6) == -7.62
    assert round(t.gap_relative_pct, 6) == -9.525
    assert t.state == "red" and out[False].year == 2024


def test_measures_by_any_grouping_under_slicers(spark):
    f = spark.createDataFrame(
        [("X", 2024, "ON_TIME", 10.0, 0, "ECONOMY"), ("X", 2024, "DELAYED", None, 20, "FIRST"),
         ("Y", 2023, "ON_TIME", 30.0, 5, "ECONOMY")],
        "airline_name string, year int, status string, price_usd double, delay_min int, cabin_class string",
    )
    out = {r.cabin_class: r for r in d.evaluate(f, ["cabin_class"], ["total_flights", "on_time_pct"], year=2024).collect()}
    assert (out["ECONOMY"].total_flights, out["ECONOMY"].on_time_pct) == (1, 100.0)
    assert (out["FIRST"].total_flights, out["FIRST"].on_time_pct) == (1, 0.0)
    card = d.evaluate(f, measures=["total_revenue", "revenue_per_flight"], airlines=["X"]).head()
    assert (card.total_revenue, card.revenue_per_flight) == (10.0, 5.0)


def test_queries_over_cleaned_rows_load_no_model(spark, scratch_dir):
    """Cleaned rows are stored apart from the models, and the star's recoding gives what its own cleaning did."""
    rows = [row(record_id=str(i), passenger_id=f"p{i}", passenger_gender=g) for i, g in enumerate(("nb", "NoBinario", "m", "X", None))]
    path = write_raw(spark, rows, f"{scratch_dir}/flight_records_raw.parquet")
    flights.airline_name_variants(spark, scratch_dir).collect()
    cards = dashboard.summary_cards(spark, scratch_dir).head()
    assert cards.total_flights == 5
    target = work_dir(spark, scratch_dir)
    assert sorted(os.listdir(target)) == ["cleaned_flights"]
    own = fc.clean_star_flights(fc.read_raw_flights(spark, path)).clean
    assert sorted(map(str, star.star_cleaned_rows(spark, scratch_dir).clean.collect())) == sorted(map(str, own.collect()))


def test_records_are_not_shuffled_to_find_their_passengers(spark, scratch_dir):
    """Only passengers that could not load are looked up, and their bookings are rejected."""
    rows = [row(record_id="1", passenger_id="p1"), row(record_id="2", passenger_id="p2", passenger_nationality="N" * 51)]
    stored = {}

    def stage(df, name):
        stored[name] = df
        df.write.parquet(f"{scratch_dir}/{name}")
        return spark.read.parquet(f"{scratch_dir}/{name}")

    m = fm.build_model(cleaned(spark, rows, f"{scratch_dir}/raw"), stage)
    assert [r[0] for r in stored["absent_passengers"].collect()] == ["p2"]
    assert [r.passenger_id for r in m.bookings.collect()] == ["p1"]
    assert [r.reasons for r in m.rejects.where("table_name = 'reservas'").collect()] == [["missing_passenger"]]
