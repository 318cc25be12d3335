"""Sales reports over the star, with inner joins: a fact whose key is NULL
or unmatched drops out of a report that names that dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bodega.functions.math import rounded_quotient
from bodega.operators.aggregate import top_k
from bodega.plans.sales_star import SalesStar

MONEY = "decimal(38,2)"


def monthly_net_sales(s: SalesStar) -> DataFrame:
    return (
        s.fact.join(s.dates, "FechaId")
        .groupBy("Anio", "Mes", "NombreMes")
        .agg(F.sum("ImporteNeto").cast(MONEY).alias("TotalVentas"))
        .orderBy("Anio", "Mes")
        .select("Anio", "NombreMes", "TotalVentas")
    )


def top_products_by_units(s: SalesStar, k: int = 5) -> DataFrame:
    totals = (
        s.fact.join(s.products.select("ProductoId", "ProductoNombre"), "ProductoId")
        .groupBy("ProductoNombre")
        .agg(F.sum("CantidadVendida").cast("bigint").alias("TotalUnidades"))
    )
    return top_k(totals, "TotalUnidades", k, [F.asc_nulls_last("ProductoNombre")])


def net_sales_by_department(s: SalesStar) -> DataFrame:
    return (
        s.fact.join(s.locations.select("LocalizacionId", "Departamento"), "LocalizacionId")
        .groupBy("Departamento")
        .agg(F.sum("ImporteNeto").cast(MONEY).alias("TotalVentas"))
        .orderBy(F.desc_nulls_last("TotalVentas"), F.asc("Departamento"))
    )


def margin_by_category(s: SalesStar) -> DataFrame:
    sums = (
        s.fact.join(s.products.select("ProductoId", "Categoria"), "ProductoId")
        .groupBy("Categoria")
        .agg(
            F.sum("ImporteNeto").cast(MONEY).alias("TotalVentas"),
            F.sum("MargenEstimado").cast(MONEY).alias("TotalMargen"),
        )
    )
    pct = rounded_quotient(F.col("TotalMargen") * 100, F.col("TotalVentas")).cast("decimal(10,2)")
    return sums.withColumn("PctMargen", pct).orderBy(F.desc_nulls_last("TotalMargen"), F.asc("Categoria"))


def margin_by_manufacturer(s: SalesStar) -> DataFrame:
    """Net sales and margin by manufacturer, year and source of the sale
    (database, comp or vent, as the sale's reference tells)."""
    feed = F.regexp_extract("source_ref", r"\.(comp|vent):\d+$", 1)
    return (
        s.fact.join(s.products.select("ProductoId", "Fabricante"), "ProductoId")
        .join(s.dates.select("FechaId", "Anio"), "FechaId")
        .groupBy("Fabricante", "Anio", F.when(feed != "", feed).otherwise("database").alias("source"))
        .agg(
            F.sum("ImporteNeto").cast(MONEY).alias("TotalVentas"),
            F.sum("MargenEstimado").cast(MONEY).alias("TotalMargen"),
        )
        .withColumn("PctMargen", rounded_quotient(F.col("TotalMargen") * 100, F.col("TotalVentas")))
    )


def sales_by_channel(s: SalesStar) -> DataFrame:
    return (
        s.fact.join(s.channels, "CanalId")
        .groupBy("CanalVenta")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("NumTransacciones"),
            F.sum("ImporteNeto").cast(MONEY).alias("TotalVentas"),
        )
        .orderBy(F.desc_nulls_last("TotalVentas"), F.asc("CanalVenta"))
    )
