"""Feed parsing, the sales star and its reports on small made-up rows."""

import datetime as dt
import os
from decimal import Decimal

from bodega.jobs import sales
from bodega.plans import olap
from bodega.plans import sales_reports as sr
from bodega.plans import sales_sources as src
from bodega.plans import sales_star as ss
from bodega.session import work_dir

HEADER = "|".join(name for name, _ in src.FEED_FIELDS)


def feed(spark, lines):
    return spark.createDataFrame(lines, "file_name string, line_no int, line string")


def test_feed_lines(spark):
    good_comp = "2024-01-03|CL1|Uno| Seg |SKU-1  |P|M|Cat|Sub|Dep||tienda|5|10|5|9.40|6.08|0.00|47.00|16.60"
    good_vent = "03/01/2024|CL2|Dos|Seg|SKU-2|P|M|Cat|Sub|Dep|Mun|Tienda|-2|10|12|9,40|6,08|0,00|-18,80|-6,64\r"
    lines = [
        ("fab1_202401_001.comp", 1, HEADER),
        ("fab1_202401_001.comp", 2, good_comp),
        ("fab1_202401_001.comp", 3, ""),
        ("fab1_202401_001.comp", 4, "2024-13-45|CL1|Uno|Seg|SKU-1|P|M|Cat|Sub|Dep|Mun|Tienda|1O|10|9|1.00|1.00|0.00|1.00|0.00"),
        ("fab1_202401_001.comp", 5, good_comp + "|extra"),
        ("fab1_202401_001.comp", 6, "2024-01-03|CL1|Uno"),
        ("fab2_202401_001.vent", 1, HEADER + "\r"),
        ("fab2_202401_001.vent", 2, good_vent),
        ("fab2_202401_001.vent", 3, "\r"),
        ("fab2_202401_001.vent", 4, good_vent.replace("9,40", "9.40")),
    ]
    rows, rejects = src.parse_feed_lines(feed(spark, lines))
    got = {r.source_ref: r for r in rows.collect()}
    assert set(got) == {"fab1_202401_001.comp:2", "fab2_202401_001.vent:2"}
    comp = got["fab1_202401_001.comp:2"]
    assert (comp.sku, comp.segment, comp.municipality, comp.channel, comp.manufacturer) == ("SKU-1", "Seg", None, "tienda", "Fabricante 1")
    vent = got["fab2_202401_001.vent:2"]
    assert vent.sale_date == dt.date(2024, 1, 3) and vent.unit_price == Decimal("9.40") and vent.quantity == -2
    assert vent.source == "vent" and vent.manufacturer == "Fabricante 2"
    rej = {(r.file_name, r.line_no): r.reasons for r in rejects.collect()}
    assert rej == {
        ("fab1_202401_001.comp", 4): ["bad_date", "bad_integer:cantidad"],
        ("fab1_202401_001.comp", 5): ["field_count"],
        ("fab1_202401_001.comp", 6): ["field_count"],
        ("fab2_202401_001.vent", 4): ["bad_decimal:precio_unitario"],
    }


def sale(ref, source="database", date=dt.date(2024, 1, 1), cust="C1", name="Name", seg="S", sku="K1",
         cat="Cat", dep="D", mun="M", channel="Tienda", qty=1, net="10.00", margin="4.00"):
    return (source, ref, date, cust, name, seg, sku, "Prod", "Brand", cat, "Sub", "Fab", dep, mun, channel,
            qty, 10, 10 - qty, Decimal("10.00"), Decimal("6.00"), Decimal("0.00"),
            None if net is None else Decimal(net), None if margin is None else Decimal(margin))


def merged(spark, rows):
    schema = ", ".join(f"{c} {t}" for c, t in src.SALE_COLUMNS)
    return spark.createDataFrame(rows, schema)


def test_sales_star_rules(spark):
    rows = [
        sale("1", date=dt.date(2024, 2, 1), name=None, seg="Late"),
        sale("2", source="vent", date=dt.date(2024, 1, 5), name="Vent Name", seg="V"),
        sale("3", source="comp", date=dt.date(2024, 1, 5), name="Comp Name", seg="C"),
        sale("4", cust="C9", name=None),  # customer without any name: rejected
        sale("5", date=dt.date(2024, 3, 1), channel=None, dep=None, mun=None),
        sale("6", date=dt.date(2024, 3, 1), cat="Zero", net="5.00"),
        sale("7", date=dt.date(2024, 3, 1), cat="Zero", net="-5.00"),
    ]
    m = merged(spark, rows)
    dims = ss.build_dimensions(m)
    cust = {r.ClienteId: (r.ClienteNombre, r.SegmentoCliente) for r in dims.customers.collect()}
    assert cust == {"C1": ("Comp Name", "C")}
    fact, rejects = ss.build_fact(m, dims)
    assert [(r.source_ref, r.reasons) for r in rejects.collect()] == [("4", ["no_customer"])]
    assert fact.count() == 6
    star = ss.SalesStar(dims.dates, dims.customers, dims.products, dims.locations, dims.channels, fact)
    # Sales without a channel: absent from the channel report, Unknown in the cube.
    assert {r.CanalVenta for r in sr.sales_by_channel(star).collect()} == {"Tienda"}
    cube = {r.CanalVenta: r.NumTransacciones for r in olap.cube_measures_by_channel(star).collect()}
    assert cube == {"Tienda": 5, "Unknown": 1}
    # Zero net sales give a NULL margin percentage.
    prod = {r.ProductoId: r for r in dims.products.collect()}
    assert len(prod) == 1
    m2 = merged(spark, [sale("6", sku="Z", cat="Zero", net="5.00"), sale("7", sku="Z", cat="Zero", net="-5.00")])
    d2 = ss.build_dimensions(m2)
    f2, _ = ss.build_fact(m2, d2)
    s2 = ss.SalesStar(d2.dates, d2.customers, d2.products, d2.locations, d2.channels, f2)
    out = sr.margin_by_category(s2).head()
    assert out.TotalVentas == Decimal("0.00") and out.PctMargen is None


def test_date_dimension_and_monthly_order(spark):
    rows = [sale("1", date=dt.date(2025, 3, 2)), sale("2", date=dt.date(2024, 12, 31)), sale("3", date=None)]
    m = merged(spark, rows)
    dims = ss.build_dimensions(m)
    d = {r.FechaId: (r.NombreMes, r.Trimestre) for r in dims.dates.collect()}
    assert d == {20250302: ("Marzo", 1), 20241231: ("Diciembre", 4)}
    fact, _ = ss.build_fact(m, dims)
    star = ss.SalesStar(dims.dates, dims.customers, dims.products, dims.locations, dims.channels, fact)
    assert [(r.Anio, r.NombreMes) for r in sr.monthly_net_sales(star).collect()] == [(2024, "Diciembre"), (2025, "Marzo")]
    levels = {}
    for r in olap.sales_date_rollup(star).collect():
        levels[r.level] = levels.get(r.level, 0) + r.ImporteNeto
    assert set(levels.values()) == {Decimal("30.00")}


def test_cube_query_and_model_hierarchies(spark):
    from pyspark.sql import functions as F

    rows = [
        sale("1", date=dt.date(2024, 1, 5), sku="K1", cat="A", channel="Tienda", dep="D1"),
        sale("2", date=dt.date(2025, 1, 7), sku="K1", cat="A", channel="Web", dep="D1"),
        sale("3", date=dt.date(2025, 2, 1), sku="K2", cat="B", channel="Tienda", dep="D2"),
    ]
    m = merged(spark, rows)
    dims = ss.build_dimensions(m)
    fact, _ = ss.build_fact(m, dims)
    star = ss.SalesStar(dims.dates, dims.customers, dims.products, dims.locations, dims.channels, fact)
    measures = {"n": F.count(F.lit(1))}
    out = {(r.Mes, r.Categoria): r.n for r in olap.cube_query(star, ["Mes", "Categoria"], measures).collect()}
    # A month used alone merges across years: both Januaries together.
    assert out[("1", "All")] == 2 and out[("All", "All")] == 3 and out[("2", "B")] == 1
    d1 = {(r.Mes, r.Categoria): r.n for r in olap.cube_query(
        star, ["Mes", "Categoria"], measures, F.col("Departamento") == "D1", ["Departamento"]).collect()}
    assert d1[("All", "All")] == 2
    model = olap.sales_date_rollup(star, olap.DATE_LEVELS_MODEL).collect()
    assert {r.level for r in model} == {0, 1, 2, 3, 4, 5, 6}


def test_stored_fact_has_one_key_for_each_sale(spark, data_root):
    fact = sales.sales_star(spark, data_root).fact
    keys = [row.TransaccionId for row in fact.select("TransaccionId").collect()]
    assert min(keys) > 0 and len(set(keys)) == len(keys)
    assert len(keys) + sales.sales_fact_rejects(spark, data_root).count() == sales.merge_sales_sources(spark, data_root).count()


def test_queries_over_merged_sales_load_no_star(spark, data_root, scratch_dir):
    for table in ("retail_txns", "maker_feed_lines"):
        spark.read.parquet(f"{data_root}/{table}.parquet").limit(50).write.parquet(f"{scratch_dir}/{table}.parquet")
    sales.audit_sales_amounts(spark, scratch_dir).collect()
    sales.products_bought_together(spark, scratch_dir).collect()
    assert sorted(os.listdir(work_dir(spark, scratch_dir))) == ["merged_sales", "sales_audit"]


def test_rejected_feed_lines_are_stored_with_the_sales_and_need_no_star(spark, data_root, scratch_dir):
    spark.read.parquet(f"{data_root}/retail_txns.parquet").limit(5).write.parquet(f"{scratch_dir}/retail_txns.parquet")
    # Made-up lines: one has too few fields, one has nothing in its 20 fields.
    lines = feed(spark, [("a.comp", 1, "header"), ("a.comp", 2, "a|b"), ("a.comp", 3, "|" * 19)])
    lines.write.parquet(f"{scratch_dir}/maker_feed_lines.parquet")
    rejects = sales.feed_line_rejects(spark, scratch_dir)
    assert [tuple(r) for r in rejects.collect()] == [("a.comp", 2, "a|b", ["field_count"])]
    assert sales.merge_sales_sources(spark, scratch_dir).count() == 6
    assert os.listdir(work_dir(spark, scratch_dir)) == ["merged_sales"]
