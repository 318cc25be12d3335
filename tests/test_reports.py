"""Dimensions, reports and measures on hand-written rows, with ties, NULLs and sort order."""

import datetime as dt
from decimal import Decimal

from bodega.operators.aggregate import table_counts, value_counts
from bodega.operators.keys import assign_ordered_keys
from bodega.operators.validate import orphans
from bodega.plans import dashboard as d
from bodega.plans import flight_cleaning as fc
from bodega.plans import flight_model as fm
from bodega.plans import olap
from bodega.plans import sales_reports as sr
from bodega.plans import sales_star as ss
from tests.rawflights import row, write_raw
from tests.test_sales import merged, sale


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def model(spark, passengers=(), flights=()):
    """A small normalized model. Airlines 1 and 3 share a name; airport 4 has no flights."""
    return fm.NormalizedModel(
        airlines=spark.createDataFrame([(1, "A1", "Uno"), (2, "B2", "Dos"), (3, "C3", "Uno")], "airline_id long, airline_code string, airline_name string"),
        airports=spark.createDataFrame([(1, "GUA"), (2, "MEX"), (3, "BOG"), (4, "LIM")], "airport_id long, airport_code string"),
        passengers=spark.createDataFrame(list(passengers), "passenger_id string, gender string, age int, nationality string"),
        flights=spark.createDataFrame(list(flights), "airline_id long, origin_airport_id long, destination_airport_id long, duration_min int"),
        bookings=None, payments=None, baggage=None, rejects=None, member_rejects=None,
    )


def test_flight_reports(spark):
    m = model(spark, flights=[(1, 1, 2, 60), (3, 1, 2, 61), (2, 2, 1, 100), (2, 1, 3, 30), (2, 2, 1, 71)])
    assert rows_of(fm.flights_by_airline(m)) == [("Dos", 3), ("Uno", 2)]
    assert rows_of(fm.top_destinations(m)) == [("GUA", 2), ("MEX", 2), ("BOG", 1)]
    assert rows_of(fm.top_destinations(m, 1)) == [("GUA", 2)]
    assert rows_of(fm.top_routes(m)) == [("GUA -> MEX", 2), ("MEX -> GUA", 2), ("GUA -> BOG", 1)]
    assert rows_of(fm.duration_by_airline(m)) == [("Dos", 67.0, 30, 100), ("Uno", 60.5, 60, 61)]


def test_passenger_reports(spark):
    people = [("a", "M", 17, "Maya"), ("b", "F", 18, "Maya"), ("c", "F", 30, "Inca"), ("d", "F", 61, None), ("e", "F", None, "Inca"), ("f", None, 45, "Azteca")]
    m = model(spark, passengers=people)
    assert rows_of(fm.age_band_distribution(m)) == [("Menor de 18", 1), ("18 - 30", 2), ("31 - 45", 1), ("Mayor de 60", 2)]
    assert rows_of(fm.top_nationalities(m)) == [("Inca", 2), ("Maya", 2), ("Azteca", 1), (None, 1)]
    assert rows_of(fm.top_nationalities(m, 1)) == [("Inca", 2)]


def cleaned(spark, folder, *rows):
    return fc.clean_star_flights(fc.read_raw_flights(spark, write_raw(spark, list(rows), f"{folder}/raw")))


def test_airports_and_baggage_of_the_normalized_load(spark, scratch_dir):
    c = cleaned(
        spark, scratch_dir,
        row(record_id="1", passenger_id="a", bags_total=None, bags_checked="NA"), row(record_id="2", passenger_id="b", origin_airport="bbb ", destination_airport="CCC", bags_total="2.0"),
        row(record_id="3", passenger_id="c", origin_airport=None),
    )
    m = fm.build_model(c)
    assert sorted(r.airport_code for r in m.airports.collect()) == ["AAA", "BBB", "CCC"]
    assert sorted((r.total_bags, r.checked_bags) for r in m.baggage.collect()) == [(0, 0), (2, 1)]


def dashboard_rows(spark):
    rows = [
        ("X", "GUA", "ECONOMY", "ON_TIME", 10.0, 0, dt.date(2024, 1, 31)), ("X", "GUA", "FIRST", "DELAYED", 20.0, 30, dt.date(2024, 1, 31)),
        ("X", "MEX", "ECONOMY", "CANCELLED", None, None, dt.date(2024, 4, 1)), ("Y", "MEX", None, None, 5.0, 15, dt.date(2025, 1, 1)),
        (None, None, "ECONOMY", "DIVERTED", 1.0, None, None), ("Y", "BOG", "ECONOMY", "ON_TIME", 2.0, 15, dt.date(2025, 1, 1)),
    ]
    f = spark.createDataFrame(rows, "airline_name string, airport_code string, cabin_class string, status string, price_usd double, delay_min int, departure_date date")
    return f.selectExpr("*", "year(departure_date) AS year", "quarter(departure_date) AS quarter", "month(departure_date) AS month")


def test_dashboard_reports(spark):
    f = dashboard_rows(spark)
    # Exactly the critical delay is not yet critical; no delay at all is not either.
    assert {tuple(r) for r in d.average_delay_by_airline(f).collect()} == {("X", 15.0, False), ("Y", 15.0, False), (None, None, False)}
    assert {r.airline_name for r in d.average_delay_by_airline(f, critical=14.9).collect() if r.critical} == {"X", "Y"}
    assert set(rows_of(d.flights_by_airline_status(f))) == {("X", 1, 1, 1, 0), ("Y", 1, 0, 0, 0), (None, 0, 0, 0, 1)}
    assert {(r.cabin_class, r.flights, round(r.share, 6)) for r in d.cabin_share(f).collect()} == {("ECONOMY", 4, 0.666667), ("FIRST", 1, 0.166667), (None, 1, 0.166667)}
    assert rows_of(d.destination_ranking(f)) == [("GUA", 2), ("MEX", 2), ("BOG", 1), (None, 1)]
    assert rows_of(d.destination_ranking(f, 1)) == [("GUA", 2)]


def test_revenue_by_period(spark):
    got = {(r.level, r.year, r.quarter, r.month, r.day): r.revenue for r in d.revenue_by_period(dashboard_rows(spark)).collect()}
    assert got == {
        (4, 2024, 1, 1, 31): 30.0, (4, 2024, 2, 4, 1): None, (4, 2025, 1, 1, 1): 7.0, (4, None, None, None, None): 1.0,
        (3, 2024, 1, 1, None): 30.0, (3, 2024, 2, 4, None): None, (3, 2025, 1, 1, None): 7.0, (3, None, None, None, None): 1.0,
        (2, 2024, 1, None, None): 30.0, (2, 2024, 2, None, None): None, (2, 2025, 1, None, None): 7.0, (2, None, None, None, None): 1.0,
        (1, 2024, None, None, None): 30.0, (1, 2025, None, None, None): 7.0, (1, None, None, None, None): 1.0, (0, None, None, None, None): 38.0,
    }


def test_status_by_route(spark):
    rows = [("GUA", "MEX", "2024-01-31 23:00:00", "ON_TIME"), ("GUA", "MEX", "2024-01-01 00:00:00", None), ("MEX", "GUA", "2024-01-01 00:00:00", "CANCELLED"), ("GUA", "MEX", None, "ON_TIME")]
    clean = spark.createDataFrame(rows, "origin_airport string, destination_airport string, d string, status string").selectExpr("*", "CAST(d AS timestamp_ntz) AS departure_datetime")
    got = set(rows_of(d.status_by_route(fc.CleanedFlights(None, None, None, clean))))
    assert got == {
        ("GUA", "MEX", "GUA -> MEX", 2024, 1, 2, 1, 0, 0, 0, 50.0), ("MEX", "GUA", "MEX -> GUA", 2024, 1, 1, 0, 0, 1, 0, 0.0),
        ("GUA", "MEX", "GUA -> MEX", None, None, 1, 1, 0, 0, 0, 100.0),
    }


def sales_star(spark, *rows):
    m = merged(spark, list(rows))
    dims = ss.build_dimensions(m)
    fact, _ = ss.build_fact(m, dims)
    return ss.SalesStar(dims.dates, dims.customers, dims.products, dims.locations, dims.channels, fact)


def test_sales_reports(spark):
    star = sales_star(
        spark,
        sale("1", sku="K1", dep="Norte", net="10.00"), sale("2", sku="K2", dep="Sur", net="10.00"), sale("3", sku="K2", dep="Este", net="-1.00"),
        sale("4", sku=None, dep=None, mun=None, net="99.00"),
    )
    assert rows_of(sr.net_sales_by_department(star)) == [("Norte", Decimal("10.00")), ("Sur", Decimal("10.00")), ("Este", Decimal("-1.00"))]
    units = star.fact.selectExpr("sum(CantidadVendida)").head()[0]
    top = rows_of(sr.top_products_by_units(star))
    assert len(top) == 1 and top[0][1] < units  # both SKUs share one name; the sale without a SKU is absent
    prices = {r.Categoria: r.PrecioPromedio for r in olap.average_unit_price_by_category(star).collect()}
    each = star.fact.head().PrecioUnitario
    assert set(prices.values()) == {float(each)} and "Unknown" in prices


def test_margin_by_manufacturer(spark):
    star = sales_star(spark, sale("1", net="10.00"), sale("fab1_202401_001.comp:2", net="5.00"), sale("g.vent:3", net="0.00"))
    got = {r.source: (r.TotalVentas, r.PctMargen is None) for r in sr.margin_by_manufacturer(star).collect()}
    assert got == {"database": (Decimal("10.00"), False), "comp": (Decimal("5.00"), False), "vent": (Decimal("0.00"), True)}


def test_dimension_members(spark):
    star = sales_star(spark, sale("1", dep="Norte", channel="Web", date=dt.date(2024, 5, 1)), sale("2", dep="Sur", channel=None, date=dt.date(2024, 6, 1)))
    got = {}
    for attribute, member in rows_of(olap.dimension_members(star)):
        got.setdefault(attribute, []).append(member)
    assert sorted(got["Departamento"]) == ["Norte", "Sur", "Unknown"]
    assert sorted(got["CanalVenta"]) == ["Unknown", "Web"]
    assert (sorted(got["Mes"]), sorted(got["Anio"])) == (["5", "6", "Unknown"], ["2024", "Unknown"])


def test_counts_and_foreign_keys(spark):
    df = spark.createDataFrame([("b", 1), ("a", 1), ("c", 2), ("c", None), (None, 3)], "v string, k int")
    assert rows_of(value_counts(df, "v")) == [("c", 2), ("a", 1), ("b", 1)]
    assert set(rows_of(table_counts([("all", df), ("none", df.limit(0))]))) == {("all", 5), ("none", 0)}
    parents = spark.createDataFrame([(1,), (1,), (None,)], "id int")
    assert sorted(r.k for r in orphans(df, parents, [("k", "id")]).collect()) == [2, 3]


def test_ordered_keys_with_many_buckets(spark):
    df = spark.range(3000).selectExpr("id * 7 % 3000 AS v", "id % 2 AS w")
    for buckets in (2, 9, 400):
        assert assign_ordered_keys(df, "k", ["v", "w"], buckets=buckets).filter("k <> v + 1").isEmpty()
