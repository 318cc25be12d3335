"""Sales jobs: extraction, feed parsing, the sales star load, its checks,
reports and cube queries."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bodega.operators.aggregate import table_counts
from bodega.operators.rowid import with_row_id, with_source_position
from bodega.operators.validate import orphans
from bodega.plans import olap, sales_checks, sales_ledger
from bodega.plans import sales_reports as sr
from bodega.plans import sales_sources as src
from bodega.plans import sales_star as ss
from bodega.session import ensure_loaded, input_signature, state_dir, work_dir
from bodega.sources.sinks import full_refresh, write_table
from bodega.sources.tables import read_table, table_path

log = logging.getLogger(__name__)

DB_TABLE = "retail_txns"
FEED_TABLE = "maker_feed_lines"
FACT_PARTITION = "AnioVenta"


def extract_sales_database(spark: SparkSession, root: str) -> DataFrame:
    """Database sale rows in the common layout (a JDBC source would be read in
    parallel id ranges with :func:`bodega.sources.files.read_jdbc`)."""
    return src.extract_database(read_table(spark, root, DB_TABLE))


def parse_maker_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Typed sale rows of the feed files, as stored before the star is loaded."""
    return merge_sales_sources(spark, root).where(F.col("source") != "database")


def feed_line_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Feed lines that could not be read, as stored before the star is loaded."""
    return _stored_sales(spark, _merged_load(spark, root))[1]


def merge_sales_sources(spark: SparkSession, root: str) -> DataFrame:
    """Database and feed rows in one table, as stored before the star is loaded."""
    return _stored_sales(spark, _merged_load(spark, root))[0]


def _stored_sales(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """(merged sales, rejected feed lines) stored in ``folder``."""
    return src.split_feed_lines(spark.read.parquet(f"{folder}/merged"))


def _merged_load(spark: SparkSession, root: str, force: bool = False) -> str:
    """Folder of the merged sales, stored apart from the star: queries over them need no star.
    Feed lines that could not be read stand in the same table, so that lines are parsed once."""
    signature = input_signature(spark, [table_path(root, DB_TABLE), table_path(root, FEED_TABLE)])

    def load(folder: str) -> None:
        feeds = src.read_feed_lines(read_table(spark, root, FEED_TABLE))
        merged = extract_sales_database(spark, root).unionByName(feeds, allowMissingColumns=True)
        write_table(merged, f"{folder}/merged")

    return ensure_loaded(spark, work_dir(spark, root, "merged_sales"), signature, load, force)


# The star load.


def _write_sales(spark: SparkSession, root: str, target: str, force: bool) -> None:
    """Take the stored merged sales, write the five dimensions in order, look
    up every sale's keys in the stored dimensions (staged once), then write the
    fact, partitioned by sale year, and its rejects from that table. A sale's
    position in it gives the fact's key, so numbering needs no sort."""
    merged, feed_rejects = _stored_sales(spark, _merged_load(spark, root, force))
    dims = ss.build_dimensions(merged)
    written = full_refresh(
        spark,
        [
            ("DimFecha", dims.dates),
            ("DimCliente", dims.customers),
            ("DimProducto", dims.products),
            ("DimLocalizacion", dims.locations),
            ("DimCanal", dims.channels),
            ("DimCliente_rechazos", dims.customer_rejects),
            ("FeedRejects", feed_rejects),
        ],
        target,
    )
    stored = ss.SalesDimensions(
        written["DimFecha"], written["DimCliente"], written["DimProducto"],
        written["DimLocalizacion"], written["DimCanal"], written["DimCliente_rechazos"],
    )
    looked_up = full_refresh(spark, [("looked_up", ss.look_up_keys(merged, stored))], f"{target}/_staging")["looked_up"]
    fact, fact_rejects = ss.split_fact(with_row_id(with_source_position(looked_up)))
    fact = fact.withColumn(FACT_PARTITION, (F.col("FechaId") / 10000).cast("int"))
    full_refresh(
        spark,
        [("FactVentas", fact), ("FactVentas_rechazos", fact_rejects)],
        target,
        partition_by={"FactVentas": [FACT_PARTITION]},
    )


def _sales_load(spark: SparkSession, root: str, force: bool = False) -> str:
    """Folder of the sales load, which runs first if it is missing or stale."""
    signature = input_signature(spark, [table_path(root, DB_TABLE), table_path(root, FEED_TABLE)])
    target = work_dir(spark, root, "sales_star")
    return ensure_loaded(spark, target, signature, lambda folder: _write_sales(spark, root, folder, force), force)


def stored_star(spark: SparkSession, target: str) -> ss.SalesStar:
    def t(name: str) -> DataFrame:
        return spark.read.parquet(f"{target}/{name}")

    return ss.SalesStar(
        t("DimFecha"), t("DimCliente"), t("DimProducto"), t("DimLocalizacion"), t("DimCanal"),
        t("FactVentas").drop(FACT_PARTITION),
    )


def sales_star(spark: SparkSession, root: str) -> ss.SalesStar:
    """The stored sales star, loading it first if missing or stale."""
    return stored_star(spark, _sales_load(spark, root))


def load_sales_star(spark: SparkSession, root: str) -> DataFrame:
    """Full refresh of the sales star; one row per table with loaded and
    rejected counts (feed lines that could not be read count as rejected)."""
    target = _sales_load(spark, root, force=True)
    s = stored_star(spark, target)

    def t(name: str) -> DataFrame:
        return spark.read.parquet(f"{target}/{name}")

    rows = [
        ("DimFecha", s.dates, None), ("DimCliente", s.customers, t("DimCliente_rechazos")),
        ("DimProducto", s.products, None), ("DimLocalizacion", s.locations, None),
        ("DimCanal", s.channels, None), ("FactVentas", s.fact, t("FactVentas_rechazos")),
        ("FeedRejects", None, t("FeedRejects")),
    ]
    out = None
    for i, (name, loaded, rejected) in enumerate(rows):
        lc = loaded.agg(F.count(F.lit(1)).alias("l")) if loaded is not None else spark.range(1).select(F.lit(0).alias("l"))
        rc = rejected.agg(F.count(F.lit(1)).alias("r")) if rejected is not None else spark.range(1).select(F.lit(0).alias("r"))
        row = lc.crossJoin(rc).select(
            F.lit(i).alias("__pos"), F.lit(name).alias("table_name"),
            F.col("l").cast("bigint").alias("rows_loaded"), F.col("r").cast("bigint").alias("rows_rejected"),
        )
        out = row if out is None else out.unionByName(row)
    return out.orderBy("__pos").drop("__pos")


def sales_load_audit(spark: SparkSession, root: str) -> DataFrame:
    s = sales_star(spark, root)
    return table_counts(
        [("FactVentas", s.fact), ("DimCliente", s.customers), ("DimProducto", s.products),
         ("DimFecha", s.dates), ("DimLocalizacion", s.locations), ("DimCanal", s.channels)],
        label="Tabla", count="Total",
    )


def star_foreign_key_check(spark: SparkSession, root: str) -> DataFrame:
    """Fact foreign keys without a parent row, with the number of fact rows."""
    s = sales_star(spark, root)
    checks = [
        ("FechaId", s.dates, "FechaId"), ("ClienteId", s.customers, "ClienteId"),
        ("ProductoId", s.products, "ProductoId"), ("LocalizacionId", s.locations, "LocalizacionId"),
        ("CanalId", s.channels, "CanalId"),
    ]
    out = None
    for fk, dim, pk in checks:
        parent = dim.select(F.col(pk).alias("__pk"))
        o = (
            orphans(s.fact.select(fk), parent, [(fk, "__pk")])
            .groupBy(fk)
            .agg(F.count(F.lit(1)).cast("bigint").alias("fact_rows"))
            .select(F.lit(fk).alias("fk_column"), F.col(fk).cast("string").alias("fk_value"), "fact_rows")
        )
        out = o if out is None else out.unionByName(o)
    return out


def sales_date_dimension(spark: SparkSession, root: str) -> DataFrame:
    return sales_star(spark, root).dates


def sales_customer_dimension(spark: SparkSession, root: str) -> DataFrame:
    return sales_star(spark, root).customers


def sales_product_dimension(spark: SparkSession, root: str) -> DataFrame:
    return sales_star(spark, root).products


def sales_location_dimension(spark: SparkSession, root: str) -> DataFrame:
    return sales_star(spark, root).locations


def sales_channel_dimension(spark: SparkSession, root: str) -> DataFrame:
    return sales_star(spark, root).channels


def sales_fact(spark: SparkSession, root: str) -> DataFrame:
    return sales_star(spark, root).fact


def sales_fact_rejects(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{_sales_load(spark, root)}/FactVentas_rechazos")


def monthly_net_sales(spark: SparkSession, root: str) -> DataFrame:
    return sr.monthly_net_sales(sales_star(spark, root))


def top_products_by_units(spark: SparkSession, root: str) -> DataFrame:
    return sr.top_products_by_units(sales_star(spark, root))


def net_sales_by_department(spark: SparkSession, root: str) -> DataFrame:
    return sr.net_sales_by_department(sales_star(spark, root))


def margin_by_category(spark: SparkSession, root: str) -> DataFrame:
    return sr.margin_by_category(sales_star(spark, root))


def sales_margin_by_manufacturer(spark: SparkSession, root: str) -> DataFrame:
    """How each manufacturer's feed compares with the database in sales and margin."""
    return sr.margin_by_manufacturer(sales_star(spark, root))


def sales_by_channel(spark: SparkSession, root: str) -> DataFrame:
    return sr.sales_by_channel(sales_star(spark, root))


def cube_measures_by_channel(spark: SparkSession, root: str) -> DataFrame:
    return olap.cube_measures_by_channel(sales_star(spark, root))


def average_unit_price_by_category(spark: SparkSession, root: str) -> DataFrame:
    return olap.average_unit_price_by_category(sales_star(spark, root))


def sales_date_rollup(spark: SparkSession, root: str) -> DataFrame:
    return olap.sales_date_rollup(sales_star(spark, root))


def sales_product_rollup(spark: SparkSession, root: str) -> DataFrame:
    return olap.sales_product_rollup(sales_star(spark, root))


def sales_customer_rollup(spark: SparkSession, root: str) -> DataFrame:
    return olap.sales_customer_rollup(sales_star(spark, root))


def sales_location_rollup(spark: SparkSession, root: str) -> DataFrame:
    return olap.sales_location_rollup(sales_star(spark, root))


def sales_cube_slice(spark: SparkSession, root: str) -> DataFrame:
    return olap.sales_cube_slice(sales_star(spark, root))


def dimension_members(spark: SparkSession, root: str) -> DataFrame:
    return olap.dimension_members(sales_star(spark, root))


def materialize_sales_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the stored summary of additive measures, partitioned by year."""
    path = work_dir(spark, root, "sales_summary")
    write_table(olap.sales_summary(sales_star(spark, root)), path, ["Anio"])
    return spark.read.parquet(path).select(*olap.SUMMARY_GRAIN, *olap.measure_columns().keys())


def refresh_sales_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Load the database rows and feed lines that no earlier run has loaded,
    whatever period they belong to, then return the summary."""
    from bodega.plans import incremental

    base = state_dir(spark, root, "sales_incremental")
    return incremental.refresh(spark, base, read_table(spark, root, DB_TABLE), read_table(spark, root, FEED_TABLE))


def restate_sales_periods(spark: SparkSession, root: str) -> DataFrame:
    """What each month's newly known sales changed in the months they belong to."""
    sales = sales_ledger.with_load_month(read_table(spark, root, DB_TABLE), parse_maker_feeds(spark, root))
    return sales_ledger.restate_periods(spark, state_dir(spark, root, "sales_periods"), sales)


def monthly_inventory_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Units sold and month-end stock per product and place, months without sales included."""
    return sales_ledger.inventory_ledger(merge_sales_sources(spark, root), read_table(spark, root, "calendar_days"))


def audit_sales_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Sales whose amounts or stock contradict their own parts. They and all other
    sales are stored as separate tables."""
    wrong, right = sales_checks.split_contradictory(sales_checks.amount_differences(merge_sales_sources(spark, root)))
    differences = ["net_difference", "margin_difference", "stock_difference"]
    tables = [("contradictory", wrong), ("consistent", right.drop(*differences))]
    stored = full_refresh(spark, tables, work_dir(spark, root, "sales_audit"))
    return stored["contradictory"].select("source_ref", *differences)


def double_reported_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales that appear more than once, and the net sales they overstate."""
    return sales_checks.double_reported(merge_sales_sources(spark, root))


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Products that customers buy on the same day, against chance."""
    return sales_checks.bought_together(merge_sales_sources(spark, root))
