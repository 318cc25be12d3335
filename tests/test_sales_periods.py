"""Restated sales periods, the inventory ledger, and checks over merged sales."""

import datetime as dt
from decimal import Decimal

from bodega.plans import sales_checks, sales_ledger
from bodega.plans.sales_sources import SALE_COLUMNS

LAYOUT = ", ".join(f"{c} {t}" for c, t in SALE_COLUMNS)


def day(text):
    return dt.date.fromisoformat(text) if text else None


def sales(spark, *rows):
    """Sales in the common layout from the columns that a test names."""
    kinds = dict(SALE_COLUMNS)

    def value(row, column):
        v = row.get(column)
        return Decimal(v) if v is not None and kinds[column].startswith("decimal") else v

    return spark.createDataFrame([tuple(value(r, c) for c, _ in SALE_COLUMNS) for r in rows], LAYOUT)


def loads(spark, *rows):
    return spark.createDataFrame(
        [("database", ref, day(load), day(sold), Decimal(amount) if amount else None) for ref, load, sold, amount in rows],
        sales_ledger.LOADED,
    )


def amounts(df):
    return {(str(r.CargaMes), r.Anio, r.Mes): (r.FilasNuevas, r.ImporteAgregado, r.ImporteAcumulado, r.Reajuste) for r in df.collect()}


def test_periods_are_restated_by_late_rows(spark, scratch_dir):
    january = [("1", "2024-01-01", "2024-01-05", "10.00"), ("2", "2024-01-01", "2024-01-09", "5.50")]
    expected = {("2024-01-01", 2024, 1): (2, Decimal("15.50"), Decimal("15.50"), False)}
    assert amounts(sales_ledger.restate_periods(spark, scratch_dir, loads(spark, *january))) == expected
    # A repeated load adds nothing, also together with new rows.
    assert amounts(sales_ledger.restate_periods(spark, scratch_dir, loads(spark, *january))) == expected
    later = [
        ("3", "2024-03-01", "2024-01-20", "-1.50"),  # late: known two months after its month
        ("4", "2024-03-01", "2024-03-02", None),
        ("5", None, "2024-01-02", "100.00"),  # no load month: last
        ("6", "2024-03-01", None, "7.00"),
    ]
    expected |= {
        ("2024-03-01", 2024, 1): (1, Decimal("-1.50"), Decimal("14.00"), True),
        ("2024-03-01", 2024, 3): (1, None, None, False),
        ("None", 2024, 1): (1, Decimal("100.00"), Decimal("114.00"), None),
        ("2024-03-01", None, None): (1, Decimal("7.00"), Decimal("7.00"), None),
    }
    assert amounts(sales_ledger.restate_periods(spark, scratch_dir, loads(spark, *january, *later))) == expected
    # A row of an old load month that arrives now still counts in order of the months.
    expected[("2024-02-01", 2024, 1)] = (1, Decimal("0.25"), Decimal("15.75"), True)
    expected[("2024-03-01", 2024, 1)] = (1, Decimal("-1.50"), Decimal("14.25"), True)
    expected[("None", 2024, 1)] = (1, Decimal("100.00"), Decimal("114.25"), None)
    assert amounts(sales_ledger.restate_periods(spark, scratch_dir, loads(spark, ("7", "2024-02-01", "2024-01-31", "0.25")))) == expected


def test_an_unfinished_load_is_made_good(spark, scratch_dir):
    rows = [("1", "2024-01-01", "2024-01-05", "10.00")]
    # Rows were written, but the totals were not.
    loads(spark, ("9", "2024-02-01", "2024-01-05", "3.00")).write.partitionBy("load_month").parquet(f"{scratch_dir}/loaded/batch=1")
    got = amounts(sales_ledger.restate_periods(spark, scratch_dir, loads(spark, *rows)))
    assert got == {("2024-01-01", 2024, 1): (1, Decimal("10.00"), Decimal("10.00"), False)}


def test_load_month_of_each_source(spark):
    txns = spark.createDataFrame(
        [(7, dt.datetime(2024, 2, 29, 23, 59), day("2024-01-03"), Decimal("1.00"))],
        "txn_id long, created_at timestamp_ntz, sale_date date, net_amount decimal(10,2)",
    )
    feeds = sales(
        spark,
        {"source": "comp", "source_ref": "fab1_202312_001.comp:2"},
        {"source": "comp", "source_ref": "fab1_202313_001.comp:2"},
        {"source": "vent", "source_ref": "other.vent:3"},
    )
    got = {r.source_ref: r.load_month for r in sales_ledger.with_load_month(txns, feeds).collect()}
    assert got == {"7": day("2024-02-01"), "fab1_202312_001.comp:2": day("2023-12-01"), "fab1_202313_001.comp:2": None, "other.vent:3": None}


def test_inventory_is_carried_through_months_without_sales(spark):
    def sale(ref, date, quantity, closing, place="Here", source="database", sku="A"):
        return {"source": source, "source_ref": ref, "sale_date": day(date), "sku": sku, "department": place, "municipality": place, "quantity": quantity, "closing_stock": closing}

    rows = sales(
        spark,
        sale("10", "2023-11-03", 4, 20), sale("9", "2023-11-03", 1, 30),  # same day: the larger number is the later
        sale("11", "2023-11-20", 2, None),  # a null stock changes nothing
        sale("f_1.comp:10", "2024-02-01", 5, 12, source="comp"), sale("f_1.comp:9", "2024-02-01", None, 13, source="comp"),
        sale("12", "2024-02-01", 1, 99),  # the database comes before the feeds
        sale("13", "2024-01-09", 3, None, place=None), sale("14", "2024-02-09", 1, 7, place=None),
        sale("15", "2031-01-01", 1, 1), sale("16", None, 1, 1), sale("17", "2024-01-01", 1, 1, sku=None),  # do not count
    )
    calendar = spark.sql("SELECT explode(sequence(DATE'2023-01-01', DATE'2024-12-31')) AS cal_date")
    got = {
        (r.Departamento, r.Anio, r.Mes): (r.CantidadVendida, r.InventarioFinal, r.Reposicion)
        for r in sales_ledger.inventory_ledger(rows, calendar).collect()
    }
    assert got == {
        ("Here", 2023, 11): (7, 20, None), ("Here", 2023, 12): (0, 20, 0), ("Here", 2024, 1): (0, 20, 0), ("Here", 2024, 2): (6, 12, -2),
        (None, 2024, 1): (3, None, None), (None, 2024, 2): (1, 7, None),
    }


def test_amounts_are_checked_against_their_parts(spark):
    right = {"quantity": 3, "unit_price": "2.50", "discount": "0.50", "net_amount": "7.00", "unit_cost": "1.00", "margin": "4.00", "opening_stock": 10, "closing_stock": 7}
    rows = sales(
        spark,
        right | {"source_ref": "right"},
        right | {"source_ref": "net", "net_amount": "7.01"},  # the margin follows the stored amount
        right | {"source_ref": "return", "quantity": -1, "net_amount": "-3.00", "margin": "-2.00", "closing_stock": 12},
        right | {"source_ref": "null part", "discount": None, "net_amount": "900.00", "margin": None},
        right | {"source_ref": "null price", "unit_price": None, "closing_stock": 8},
    )
    wrong, rest = sales_checks.split_contradictory(sales_checks.amount_differences(rows))
    got = {r.source_ref: (r.net_difference, r.margin_difference, r.stock_difference) for r in wrong.collect()}
    assert got == {
        "net": (Decimal("0.01"), Decimal("-0.01"), 0),
        "return": (Decimal("0.00"), Decimal("0.00"), 1),
        "null price": (None, Decimal("0.00"), 1),
    }
    assert {r.source_ref for r in rest.collect()} == {"right", "null part"}


def test_double_reported_sales(spark):
    sale = {"sale_date": day("2024-01-01"), "sku": "A", "customer_id": None, "quantity": 2, "net_amount": "5.00"}
    rows = sales(
        spark,
        sale | {"source": "database", "source_ref": "20"}, sale | {"source": "comp", "source_ref": "f_1:3"}, sale | {"source": "comp", "source_ref": "f_1:12"},
        sale | {"source": "vent", "source_ref": "g:2", "sku": "a"},  # another case is another sale
        sale | {"source": "vent", "source_ref": "g:5", "net_amount": None}, sale | {"source": "vent", "source_ref": "g:4", "net_amount": None},
    )
    got = {r.first_source_ref: (r.copies, r.sources, r.excess_net_amount) for r in sales_checks.double_reported(rows).collect()}
    assert got == {"20": (3, ["comp", "database"], Decimal("10.00")), "g:4": (2, ["vent"], None)}


def test_products_bought_together(spark):
    def sale(customer, date, sku, quantity=1):
        return {"customer_id": customer, "sale_date": day(date), "sku": sku, "quantity": quantity}

    rows = sales(
        spark,
        sale("c1", "2024-01-01", "A"), sale("c1", "2024-01-01", "B"), sale("c1", "2024-01-01", "B"), sale("c1", "2024-01-01", "a"),
        sale("c2", "2024-01-01", "B"), sale("c2", "2024-01-01", "A"),
        sale("c1", "2024-01-02", "A"), sale("c3", "2024-01-01", "A", 0), sale("c3", "2024-01-01", "B"),
        sale(None, "2024-01-01", "A"), sale(None, "2024-01-01", "B"),
    )
    # Four baskets; A is in three, B in three, a in one.
    got = {(r.sku_a, r.sku_b): (r.baskets, round(r.lift, 9)) for r in sales_checks.bought_together(rows).collect()}
    assert got == {("A", "B"): (2, round(8 / 9, 9)), ("A", "a"): (1, round(4 / 3, 9)), ("B", "a"): (1, round(4 / 3, 9))}
