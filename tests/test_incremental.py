"""Incremental sales loading against a full load. All sales are made up."""

import datetime as dt
from decimal import Decimal

from bodega.plans import incremental, olap
from bodega.plans import sales_sources as src
from bodega.plans import sales_star as ss

TXN_SCHEMA = "txn_id bigint, created_at timestamp_ntz, " + ", ".join(
    f"{c} {t}" for c, t in src.SALE_COLUMNS if c not in ("source", "source_ref")
)


def sale(txn_id, day, created, sku="SKU-1", name="Cacao", customer="CL1"):
    money = [Decimal(10), Decimal(6), Decimal(0), Decimal(20), Decimal(8)]
    return (
        txn_id, created, day, customer, "Ana", "Minorista", sku, name, "M", "Granos", "S", "Fabricante 1",
        "Cusa", "Uno", "Tienda", 2, 9, 7, *money,
    )


def feed_line(day, sku):
    return f"{day}|CL2|Eva|Minorista|{sku}|Te|M|Bebidas|S|Cusa|Dos|Tienda|1|5|4|10.00|6.00|0.00|10.00|4.00"


def full(spark, txns, lines):
    merged = src.merge_sources(src.extract_database(txns), src.parse_feed_lines(lines)[0])
    dims = ss.build_dimensions(merged)
    fact, _ = ss.build_fact(merged, dims)
    star = ss.SalesStar(dims.dates, dims.customers, dims.products, dims.locations, dims.channels, fact)
    return sorted(map(tuple, olap.sales_summary(star).collect()), key=str)


def test_every_new_row_is_loaded_whatever_its_period(spark, scratch_dir, monkeypatch):
    day, at = dt.date, dt.datetime
    txns = [sale(1, day(2024, 5, 1), at(2024, 5, 1)), sale(2, day(2025, 2, 3), at(2025, 2, 3), "SKU-2", "Sal")]
    lines = [("fab1_202501_001.comp", 1, "header"), ("fab1_202501_001.comp", 2, feed_line("2025-01-05", "SKU-3"))]

    def load():
        t = spark.createDataFrame(txns, TXN_SCHEMA)
        f = spark.createDataFrame(lines, "file_name string, line_no int, line string")
        got = sorted(map(tuple, incremental.refresh(spark, scratch_dir, t, f).collect()), key=str)
        assert got == full(spark, t, f)
        return got

    def keys():
        done = incremental.done_batches(spark, scratch_dir)
        rows = spark.read.parquet(f"{scratch_dir}/dims/{done[-1]}/DimProducto").collect()
        return {r.ProductoSKU: r.ProductoId for r in rows}

    first = load()
    members = keys()
    with monkeypatch.context() as patch:
        patch.setattr(incremental, "_stage_new", None)  # without new data, no sale is looked up
        assert load() == first
    assert load() == first and len(incremental.done_batches(spark, scratch_dir)) == 1
    # A late row of a finished year, a new file of a finished month, and a row
    # recorded long ago with a newer sale date.
    txns.append(sale(3, day(2024, 1, 9), at(2024, 12, 30), "SKU-0", "Ron"))
    load()
    lines += [("fab1_202501_002.comp", 1, "header"), ("fab1_202501_002.comp", 2, feed_line("2025-01-07", "SKU-3"))]
    load()
    txns.append(sale(4, day(2025, 2, 8), at(2023, 6, 1)))
    load()
    assert members.items() <= keys().items() and len(keys()) == 4
