"""Cube-style queries over the sales star.

Facts are joined to every dimension they need with an 'Unknown' member for
NULL keys (text attributes read 'Unknown', numeric ones NULL), so cube totals
equal the fact's totals even where the SQL reports (inner joins) lose rows.
Subtotal rows carry a ``level`` so they cannot be confused with NULL members.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bodega.operators.aggregate import rollup_levels
from bodega.operators.lookup import with_unknown_member
from bodega.operators.validate import fail_on_duplicate_keys
from bodega.plans.sales_star import MEASURES, SalesStar

MONEY = "decimal(38,2)"
INT_MEASURES = ("CantidadVendida", "InventarioInicial", "InventarioFinal")

DATE_ATTRS = ("Anio", "Trimestre", "Mes", "Dia", "NombreMes", "Fecha")
CUSTOMER_ATTRS = ("ClienteNombre", "SegmentoCliente")
PRODUCT_ATTRS = ("ProductoSKU", "ProductoNombre", "Marca", "Categoria", "Subcategoria", "Fabricante")
LOCATION_ATTRS = ("Departamento", "Municipio")
CHANNEL_ATTRS = ("CanalVenta",)


def cube_rows(s: SalesStar, dims: Sequence[str] = ("date", "customer", "product", "location", "channel")) -> DataFrame:
    """Facts joined to the named dimensions only (unused dimensions are not
    joined), each with its Unknown member."""
    f = s.fact
    if "date" in dims:
        f = with_unknown_member(f, s.dates, "FechaId", DATE_ATTRS, ("NombreMes",))
    if "customer" in dims:
        f = with_unknown_member(f, s.customers.withColumn("ClienteKey", F.col("ClienteId")), "ClienteId",
                                ("ClienteKey", *CUSTOMER_ATTRS), ("ClienteKey", *CUSTOMER_ATTRS))
    if "product" in dims:
        f = with_unknown_member(f, s.products, "ProductoId", PRODUCT_ATTRS, PRODUCT_ATTRS)
    if "location" in dims:
        f = with_unknown_member(f, s.locations, "LocalizacionId", LOCATION_ATTRS, LOCATION_ATTRS)
    if "channel" in dims:
        f = with_unknown_member(f, s.channels, "CanalId", CHANNEL_ATTRS, CHANNEL_ATTRS)
    return f


# Which dimension provides each browsable attribute.
ATTRIBUTE_DIMENSION = {
    **{a: "date" for a in DATE_ATTRS},
    **{a: "customer" for a in (*CUSTOMER_ATTRS, "ClienteKey")},
    **{a: "product" for a in PRODUCT_ATTRS},
    **{a: "location" for a in LOCATION_ATTRS},
    **{a: "channel" for a in CHANNEL_ATTRS},
}

# Hierarchies as the cube model declares them, and as the project's
# documentation lists them (the default).
DATE_LEVELS = ("Anio", "Trimestre", "Mes", "Dia")
DATE_LEVELS_MODEL = ("Anio", "Trimestre", "Mes", "NombreMes", "Dia", "Fecha")
PRODUCT_LEVELS = ("Categoria", "Subcategoria", "ProductoSKU")
PRODUCT_LEVELS_MODEL = ("ProductoId", "ProductoNombre", "ProductoSKU", "Marca", "Fabricante", "Categoria", "Subcategoria")


def rows_for(s: SalesStar, attributes: Sequence[str]) -> DataFrame:
    """Facts joined to exactly the dimensions that the attributes need."""
    dims = {ATTRIBUTE_DIMENSION[a] for a in attributes if a in ATTRIBUTE_DIMENSION}
    return cube_rows(s, [d for d in ("date", "customer", "product", "location", "channel") if d in dims])


def hierarchy_rollup(s: SalesStar, levels: Sequence[str], measures: dict[str, Column]) -> DataFrame:
    """Subtotals along any ordered list of attributes, with a level column."""
    return rollup_levels(rows_for(s, levels), list(levels), measures)


def cube_query(
    s: SalesStar,
    axes: Sequence[str],
    measures: dict[str, Column],
    where: Column | None = None,
    where_attributes: Sequence[str] = (),
) -> DataFrame:
    """Slice and dice: every subset of ``axes`` with 'All' in place of a
    rolled-up attribute (values as text). ``where`` filters facts first and
    may use ``where_attributes``. An attribute used alone merges across its
    parents (every January together)."""
    rows = rows_for(s, [*axes, *where_attributes])
    if where is not None:
        rows = rows.where(where)
    return _cube(rows, axes, measures)


def _cube(rows: DataFrame, axes: Sequence[str], measures: dict[str, Column]) -> DataFrame:
    rows = rows.withColumns({a: F.col(a).cast("string") for a in axes})
    g = rows.cube(*axes).agg(*[c.alias(n) for n, c in measures.items()], *[F.grouping(a).alias(f"__g_{a}") for a in axes])
    return g.select(
        *[F.when(F.col(f"__g_{a}") == 1, F.lit("All")).otherwise(F.col(a)).alias(a) for a in axes],
        *measures.keys(),
    )


def measure_columns() -> dict[str, Column]:
    """The nine modelled measures: eight sums and the row count."""
    out = {}
    for _, name in MEASURES:
        out[name] = F.sum(name).cast("bigint" if name in INT_MEASURES else MONEY)
    out["NumTransacciones"] = F.count(F.lit(1)).cast("bigint")
    return out


def cube_measures_by_channel(s: SalesStar) -> DataFrame:
    m = measure_columns()
    return cube_rows(s, ["channel"]).groupBy("CanalVenta").agg(*[c.alias(n) for n, c in m.items()])


def average_unit_price_by_category(s: SalesStar) -> DataFrame:
    return cube_rows(s, ["product"]).groupBy("Categoria").agg(
        F.avg(F.col("PrecioUnitario").cast("double")).alias("PrecioPromedio")
    )


def sales_date_rollup(s: SalesStar, levels: Sequence[str] = DATE_LEVELS) -> DataFrame:
    return hierarchy_rollup(
        s, levels,
        {"ImporteNeto": F.sum("ImporteNeto").cast(MONEY), "CantidadVendida": F.sum("CantidadVendida").cast("bigint")},
    )


def sales_product_rollup(s: SalesStar, levels: Sequence[str] = PRODUCT_LEVELS) -> DataFrame:
    return hierarchy_rollup(
        s, levels,
        {"ImporteNeto": F.sum("ImporteNeto").cast(MONEY), "MargenEstimado": F.sum("MargenEstimado").cast(MONEY)},
    )


def sales_customer_rollup(s: SalesStar) -> DataFrame:
    rows = cube_rows(s, ["customer"]).withColumn("ClienteId", F.col("ClienteKey"))
    return rollup_levels(
        rows,
        ["SegmentoCliente", "ClienteId"],
        {"ImporteNeto": F.sum("ImporteNeto").cast(MONEY), "NumTransacciones": F.count(F.lit(1)).cast("bigint")},
    )


def sales_location_rollup(s: SalesStar) -> DataFrame:
    return hierarchy_rollup(
        s, LOCATION_ATTRS,
        {"ImporteNeto": F.sum("ImporteNeto").cast(MONEY), "NumTransacciones": F.count(F.lit(1)).cast("bigint")},
    )


def top_department(rows: DataFrame) -> DataFrame:
    """One row: the department with the largest net sales (ties by name)."""
    return (
        rows.where(F.col("Departamento").isNotNull())
        .groupBy("Departamento")
        .agg(F.sum("ImporteNeto").alias("__v"))
        .orderBy(F.desc_nulls_last("__v"), F.asc("Departamento"))
        .limit(1)
        .select(F.col("Departamento").alias("__slice"))
    )


def sales_cube_slice(s: SalesStar, department: str | None = None) -> DataFrame:
    """Every subset of {Anio, Categoria, CanalVenta} over the facts of one
    department (default: the department with the largest net sales)."""
    measures = {
        "ImporteNeto": F.sum("ImporteNeto").cast(MONEY),
        "NumTransacciones": F.count(F.lit(1)).cast("bigint"),
    }
    axes = ["Anio", "Categoria", "CanalVenta"]
    if department is not None:
        return cube_query(s, axes, measures, F.col("Departamento") == department, ["Departamento"])
    # The chosen department is a one-row frame, joined by broadcast.
    chosen = top_department(rows_for(s, ["Departamento"]))
    rows = rows_for(s, [*axes, "Departamento"])
    rows = rows.join(F.broadcast(chosen), rows["Departamento"] == chosen["__slice"], "left_semi")
    return _cube(rows, axes, measures)


# Browsable attributes: (attribute, dimension).
MEMBER_ATTRIBUTES = (
    ("Anio", "dates"), ("Mes", "dates"), ("Trimestre", "dates"),
    ("SegmentoCliente", "customers"),
    ("Categoria", "products"), ("Subcategoria", "products"), ("Marca", "products"),
    ("Departamento", "locations"),
    ("CanalVenta", "channels"),
)


def dimension_members(s: SalesStar) -> DataFrame:
    """Distinct members of each browsable attribute plus 'Unknown'; evaluating
    it fails when any dimension key repeats."""
    out = None
    for attr, dim in MEMBER_ATTRIBUTES:
        t = getattr(s, dim)
        vals = t.select(F.col(attr).cast("string").alias("member")).where(F.col("member").isNotNull())
        vals = vals.unionByName(t.sparkSession.range(1).select(F.lit("Unknown").alias("member"))).distinct()
        vals = vals.select(F.lit(attr).alias("attribute"), "member")
        out = vals if out is None else out.unionByName(vals)
    return fail_on_duplicate_keys(
        out,
        [
            (s.dates, ["FechaId"], "DimFecha"),
            (s.customers, ["ClienteId"], "DimCliente"),
            (s.products, ["ProductoId"], "DimProducto"),
            (s.locations, ["LocalizacionId"], "DimLocalizacion"),
            (s.channels, ["CanalId"], "DimCanal"),
        ],
    )


SUMMARY_GRAIN = ("Anio", "Mes", "Categoria", "Departamento", "CanalVenta")


def sales_summary(s: SalesStar) -> DataFrame:
    """Additive measures by year, month, category, department and channel."""
    rows = cube_rows(s, ["date", "product", "location", "channel"])
    m = measure_columns()
    return rows.groupBy(*SUMMARY_GRAIN).agg(*[c.alias(n) for n, c in m.items()])
