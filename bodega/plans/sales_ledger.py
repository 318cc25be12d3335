"""Sales by period as they became known, and the stock that months leave behind."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bodega.sources.sinks import read_stored, write_table

#: Rows that a restatement takes: a sale's reference, the month that brought it, its date and amount.
LOADED = "source string, source_ref string, load_month date, sale_date date, net_amount decimal(10,2)"
TOTALS = (
    "CargaMes date, Anio int, Mes int, FilasNuevas bigint, ImporteAgregado decimal(38,2), "
    "ImporteAcumulado decimal(38,2), Reajuste boolean"
)


def with_load_month(txns: DataFrame, feed_sales: DataFrame) -> DataFrame:
    """Database and feed sales with the first day of the month that brought them:
    the month in which the database row was recorded, or the yyyyMM between the
    underscores of the feed file's name (NULL if that is no month)."""
    month = F.regexp_extract("source_ref", r"^[^_]*_(\d{6})_", 1)
    return txns.select(
        F.lit("database").alias("source"), F.col("txn_id").cast("string").alias("source_ref"),
        F.to_date(F.date_trunc("month", F.to_date("created_at"))).alias("load_month"), "sale_date", "net_amount",
    ).union(
        feed_sales.select("source", "source_ref", F.try_to_date(month, "yyyyMM"), "sale_date", "net_amount")
    )


def restate_periods(spark: SparkSession, base: str, sales: DataFrame) -> DataFrame:
    """Add the rows of ``sales`` (LOADED) that no earlier call has added, and
    return what each load month changed in each sale month.

    State under ``base``:

    * ``loaded/batch=<n>/load_month=<m>``  references of the rows each call added;
    * ``totals/version=<n>``  the result after call n, one row per load month and sale month.

    A row's load month never changes, so new rows are looked for only in the load
    months that ``sales`` holds. Totals are merged, not computed anew: the cost of
    a call follows its own rows. A version is written as one file after its rows,
    so a call that stops leaves the last finished version, and is made good by
    the next one.
    """
    stored = read_stored(spark, f"{base}/totals", f"{TOTALS}, version int")
    version = stored.agg(F.max("version")).head()[0] or 0
    current = stored.where(F.col("version") == version).drop("version")

    months = [row[0] for row in sales.select("load_month").distinct().collect()]  # one row for each month
    loaded = read_stored(spark, f"{base}/loaded", "source string, source_ref string, batch int, load_month date").where(
        (F.col("batch") <= version)
        & (F.col("load_month").isin([m for m in months if m is not None]) | (F.lit(None in months) & F.col("load_month").isNull()))
    )
    new = sales.join(loaded.select("source", "source_ref"), ["source", "source_ref"], "left_anti")
    batch = f"{base}/loaded/batch={version + 1}"
    new.write.mode("overwrite").partitionBy("load_month").parquet(batch)
    new = spark.read.schema(LOADED).parquet(batch)
    added = new.groupBy(F.col("load_month").alias("CargaMes"), F.year("sale_date").alias("Anio"), F.month("sale_date").alias("Mes")).agg(
        F.count("*").alias("FilasNuevas"), F.sum("net_amount").alias("ImporteAgregado")
    )
    if added.isEmpty():
        return current

    known = ["CargaMes", "Anio", "Mes", "FilasNuevas", "ImporteAgregado"]
    changes = current.select(*known).union(added.select(*known)).groupBy("CargaMes", "Anio", "Mes").agg(
        F.sum("FilasNuevas").alias("FilasNuevas"), F.sum("ImporteAgregado").cast("decimal(38,2)").alias("ImporteAgregado")
    )
    running = F.expr("sum(ImporteAgregado) OVER (PARTITION BY Anio, Mes ORDER BY CargaMes NULLS LAST)")
    totals = changes.withColumn("ImporteAcumulado", running.cast("decimal(38,2)")).withColumn(
        "Reajuste", F.col("CargaMes") > F.make_date("Anio", "Mes", F.lit(1))
    )
    write_table(totals.coalesce(1), f"{base}/totals/version={version + 1}")
    return spark.read.schema(TOTALS).parquet(f"{base}/totals/version={version + 1}")


def inventory_ledger(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Units sold and month-end stock of each shelf for every calendar month, from
    its first sale to the last month with any sale.

    A shelf is a SKU in a department and municipality; NULL is a place of its own.
    Stock is the last closing stock known by the month's end and is carried through
    months without one. Reposicion is the restocking that the change implies.
    Only sales with a SKU and a date in ``calendar`` count.

    Sales are reduced to one row per shelf and month; a month then fills the gap up
    to the shelf's next one itself, so empty months take no join.
    """
    shelf = ["sku", "department", "municipality"]
    days = calendar.select(F.col("cal_date").alias("sale_date")).distinct()
    rows = sales.where(F.col("sku").isNotNull()).join(days, "sale_date", "left_semi")
    # Later sales of a day: feeds after the database, then by position.
    file_and_line = F.when(F.col("source") != "database", F.col("source_ref"))
    order = F.struct(
        F.col("sale_date"),
        F.col("source") != "database",
        F.when(F.col("source") == "database", F.col("source_ref")).try_cast("bigint"),
        F.regexp_extract(file_and_line, r"^(.*):\d+$", 1),
        F.regexp_extract(file_and_line, r":(\d+)$", 1).try_cast("bigint"),
    )
    month = F.year("sale_date") * 12 + F.month("sale_date") - 1
    monthly = rows.groupBy(*shelf, month.alias("m")).agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("sold"),
        F.max(F.when(F.col("closing_stock").isNotNull(), F.struct(order.alias("o"), "closing_stock")))["closing_stock"].alias("stock"),
    )
    last = monthly.agg(F.max("m").alias("__last"))
    over = f"OVER (PARTITION BY {', '.join(shelf)} ORDER BY m)"
    carried = (
        monthly.crossJoin(F.broadcast(last))
        .withColumn("stock", F.expr(f"last_value(stock) IGNORE NULLS {over}"))
        .withColumn("__before", F.expr(f"lag(stock) {over}"))
        .withColumn("__until", F.coalesce(F.expr(f"lead(m) {over}") - 1, F.col("__last")))
    )
    months = calendar.select((F.year("cal_date") * 12 + F.month("cal_date") - 1).alias("month")).distinct()
    filled = carried.withColumn("month", F.explode(F.sequence("m", "__until"))).join(months, "month", "left_semi")
    own = F.col("month") == F.col("m")
    sold = F.when(own, F.col("sold")).otherwise(0)
    return filled.select(
        F.col("sku").alias("ProductoSKU"), F.col("department").alias("Departamento"), F.col("municipality").alias("Municipio"),
        F.floor(F.col("month") / 12).cast("int").alias("Anio"), (F.col("month") % 12 + 1).cast("int").alias("Mes"),
        sold.cast("bigint").alias("CantidadVendida"), F.col("stock").alias("InventarioFinal"),
        (F.col("stock").cast("bigint") - F.when(own, F.col("__before")).otherwise(F.col("stock")) + sold).alias("Reposicion"),
    )
