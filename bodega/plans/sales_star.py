"""Sales star: date, customer, product, location and channel dimensions and
one fact row per merged sale.

"First" row of a customer or product: earliest sale date (unknown dates
last), then database before ``.comp`` before ``.vent``, then lineage text.
A NULL natural key gives a NULL foreign key; a non-null key without a member
rejects the sale.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bodega.functions.dates import date_key, month_name
from bodega.operators.dedupe import keep_first
from bodega.operators.keys import assign_keys
from bodega.operators.rowid import ROW_ID
from bodega.operators.validate import reason_list

TABLES = ("DimFecha", "DimCliente", "DimProducto", "DimLocalizacion", "DimCanal", "FactVentas")
MEASURES = (
    ("quantity", "CantidadVendida"), ("opening_stock", "InventarioInicial"), ("closing_stock", "InventarioFinal"),
    ("unit_price", "PrecioUnitario"), ("unit_cost", "CostoUnitario"), ("discount", "Descuento"),
    ("net_amount", "ImporteNeto"), ("margin", "MargenEstimado"),
)
SOURCE_RANK = {"database": 0, "comp": 1, "vent": 2}


def first_row_order() -> list[Column]:
    rank = F.coalesce(F.element_at(F.create_map(*[F.lit(x) for kv in SOURCE_RANK.items() for x in kv]), F.col("source")), F.lit(9))
    return [F.isnull("sale_date"), F.col("sale_date"), rank, F.col("source_ref")]


@dataclass(frozen=True)
class SalesDimensions:
    dates: DataFrame
    customers: DataFrame
    products: DataFrame
    locations: DataFrame
    channels: DataFrame
    customer_rejects: DataFrame


@dataclass(frozen=True)
class SalesStar:
    dates: DataFrame
    customers: DataFrame
    products: DataFrame
    locations: DataFrame
    channels: DataFrame
    fact: DataFrame


def date_dimension(merged: DataFrame) -> DataFrame:
    d = F.col("Fecha")
    return (
        merged.select(F.col("sale_date").alias("Fecha"))
        .where(d.isNotNull())
        .distinct()
        .select(
            date_key(d).alias("FechaId"),
            d,
            F.dayofmonth(d).alias("Dia"),
            F.month(d).alias("Mes"),
            month_name(d).alias("NombreMes"),
            F.quarter(d).alias("Trimestre"),
            F.year(d).alias("Anio"),
        )
    )


def customer_dimension(merged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(members, rejected ids): name and segment from the first row that has a name."""
    rows = merged.where(F.col("customer_id").isNotNull())
    named = keep_first(rows.where(F.col("customer_name").isNotNull()), ["customer_id"], first_row_order(), ["customer_name", "segment"])
    ids = rows.select("customer_id").distinct()
    cand = ids.join(named, "customer_id", "left").withColumn(
        "reasons",
        reason_list([(F.col("customer_name").isNull(), "no_name"), (F.length("customer_id") > 20, "too_long:ClienteId")]),
    )
    ok = F.size("reasons") == 0
    members = cand.where(ok).select(
        F.col("customer_id").alias("ClienteId"),
        F.col("customer_name").alias("ClienteNombre"),
        F.col("segment").alias("SegmentoCliente"),
    )
    return members, cand.where(~ok).select(F.col("customer_id").alias("ClienteId"), "reasons")


def product_dimension(merged: DataFrame) -> DataFrame:
    first = keep_first(
        merged.where(F.col("sku").isNotNull()),
        ["sku"],
        first_row_order(),
        ["product_name", "brand", "category", "subcategory", "manufacturer"],
    )
    keyed = assign_keys(first, "ProductoId", ["sku"])
    return keyed.select(
        "ProductoId",
        F.col("sku").alias("ProductoSKU"),
        F.col("product_name").alias("ProductoNombre"),
        F.col("brand").alias("Marca"),
        F.col("category").alias("Categoria"),
        F.col("subcategory").alias("Subcategoria"),
        F.col("manufacturer").alias("Fabricante"),
    )


def location_dimension(merged: DataFrame) -> DataFrame:
    pairs = (
        merged.select(F.col("department").alias("Departamento"), F.col("municipality").alias("Municipio"))
        .where(F.col("Departamento").isNotNull() | F.col("Municipio").isNotNull())
        .distinct()
    )
    return assign_keys(pairs, "LocalizacionId", ["Departamento", "Municipio"]).select("LocalizacionId", "Departamento", "Municipio")


def channel_dimension(merged: DataFrame) -> DataFrame:
    channels = merged.select(F.col("channel").alias("CanalVenta")).where(F.col("CanalVenta").isNotNull()).distinct()
    return assign_keys(channels, "CanalId", ["CanalVenta"]).select("CanalId", "CanalVenta")


def build_dimensions(merged: DataFrame) -> SalesDimensions:
    customers, customer_rejects = customer_dimension(merged)
    return SalesDimensions(
        date_dimension(merged), customers, product_dimension(merged),
        location_dimension(merged), channel_dimension(merged), customer_rejects,
    )


def look_up_keys(merged: DataFrame, dims: SalesDimensions) -> DataFrame:
    """Each merged sale with its dimension keys, its measures and the reasons
    that keep it out of the fact. Dimension natural keys are unique, so each left
    join adds at most one member per sale and never multiplies rows."""
    d = dims.dates.select(F.col("FechaId").alias("__fecha"))
    c = dims.customers.select(F.col("ClienteId").alias("__cliente"))
    p = dims.products.select("ProductoId", F.col("ProductoSKU").alias("__sku"))
    loc = dims.locations.select("LocalizacionId", F.col("Departamento").alias("__dep"), F.col("Municipio").alias("__mun"))
    ch = dims.channels.select("CanalId", F.col("CanalVenta").alias("__canal"))
    m = merged.withColumn("__date_key", date_key(F.col("sale_date")))
    f = (
        m.join(d, m["__date_key"] == d["__fecha"], "left")
        .join(c, m["customer_id"] == c["__cliente"], "left")
        .join(p, m["sku"] == p["__sku"], "left")
        .join(
            loc,
            (m["department"].isNotNull() | m["municipality"].isNotNull())
            & m["department"].eqNullSafe(loc["__dep"])
            & m["municipality"].eqNullSafe(loc["__mun"]),
            "left",
        )
        .join(ch, m["channel"] == ch["__canal"], "left")
    )
    return f.select(
        "source_ref",
        F.col("__fecha").alias("FechaId"),
        F.col("__cliente").alias("ClienteId"),
        "ProductoId",
        "LocalizacionId",
        "CanalId",
        *[F.col(src).alias(dst) for src, dst in MEASURES],
        reason_list(
            [
                (F.col("customer_id").isNotNull() & F.col("__cliente").isNull(), "no_customer"),
                (F.col("sku").isNotNull() & F.col("ProductoId").isNull(), "no_product"),
                ((F.col("department").isNotNull() | F.col("municipality").isNotNull()) & F.col("LocalizacionId").isNull(), "no_location"),
                (F.col("channel").isNotNull() & F.col("CanalId").isNull(), "no_channel"),
                (F.col("sale_date").isNotNull() & F.col("__fecha").isNull(), "no_date"),
            ]
        ).alias("reasons"),
    )


def split_fact(looked_up: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(fact, rejects) of looked-up sales, whose ``row_id`` becomes the fact's key."""
    ok = F.size("reasons") == 0
    fact = looked_up.where(ok).withColumnRenamed(ROW_ID, "TransaccionId").select(
        "TransaccionId", "source_ref", "FechaId", "ClienteId", "ProductoId", "LocalizacionId", "CanalId",
        *[measure for _, measure in MEASURES],
    )
    return fact, looked_up.where(~ok).select("source_ref", "reasons")


def build_fact(merged: DataFrame, dims: SalesDimensions) -> tuple[DataFrame, DataFrame]:
    """(fact, rejects) in one plan, for sales that are not stored in between."""
    return split_fact(assign_keys(look_up_keys(merged, dims), ROW_ID, ["source_ref"]))
