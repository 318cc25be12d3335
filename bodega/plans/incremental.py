"""Incremental sales loading: whatever database rows and feed lines are new.

State kept under one folder:

* ``staged/batch=<id>/sale_year=<y>``  merged sale rows of each batch;
* ``dims/<id>/...``  dimensions and first-row state as of each batch (a new
  folder per batch, so a batch never overwrites the tables it reads);
* ``summary/Anio=<y>``  the stored summary, rewritten only for changed years;
* ``done/batch=<id>``   the log of finished batches;
* ``parts/<id>``         row count and checksum of each part of the sources
  (a range of database ids, or a feed file) as of each batch.

A run first compares the parts with what it has seen: only rows of parts that
changed are looked up among the sales already loaded, and without any, no sale is.

A run loads the sales whose source reference no finished batch holds, however
old their dates are, as one batch with the next number. It is logged as done
only after its summary years are written from all finished batches and itself,
so loading the same input twice, or again after a stop, changes nothing.
Existing member keys never change; new members get keys above the current
maximum; member attributes follow the first-row rule over all rows seen so far.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bodega.operators.keys import assign_keys
from bodega.plans import olap
from bodega.plans import sales_sources as src
from bodega.plans import sales_star as ss
from bodega.sources.sinks import overwrite_partitions, read_if_stored, read_stored, write_table


def _null_safe_join(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> DataFrame:
    r = right.select(*[F.col(c).alias(f"__r_{c}") for c in cols], *[c for c in right.columns if c not in cols])
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(r[f"__r_{c}"])
        cond = e if cond is None else cond & e
    return left.join(r, cond, "left").drop(*[f"__r_{c}" for c in cols])


def keep_keys(members: DataFrame, previous: DataFrame | None, natural: Sequence[str], key: str) -> DataFrame:
    """Members with their previous key; new members numbered after the
    current maximum (one-row aggregate, broadcast)."""
    attrs = [c for c in members.columns if c != key]
    fresh_members = members.select(*attrs)
    if previous is None:
        return assign_keys(fresh_members, key, list(natural)).select(key, *attrs)
    joined = _null_safe_join(fresh_members, previous.select(*natural, key), natural)
    old = joined.where(F.col(key).isNotNull())
    new = joined.where(F.col(key).isNull()).drop(key)
    top = previous.agg(F.coalesce(F.max(key), F.lit(0)).alias("__top"))
    numbered = assign_keys(new, "__k", list(natural)).crossJoin(F.broadcast(top)).withColumn(
        key, (F.col("__k") + F.col("__top")).cast("bigint")
    )
    return old.select(key, *attrs).unionByName(numbered.select(key, *attrs))


def done_batches(spark: SparkSession, base: str) -> list[str]:
    done = read_stored(spark, f"{base}/done", "finished string, batch string")
    return sorted(r[0] for r in done.select("batch").distinct().collect())


def _first_rows(rows: DataFrame, key: str, attrs: Sequence[str], named_only: bool = False) -> DataFrame:
    """Per natural key, the first row's order tuple and attributes. Taking
    the first row is associative, so merging the stored first rows with a
    batch's first rows gives the first rows over all data seen so far."""
    r = rows.where(F.col(key).isNotNull())
    if named_only:
        r = r.where(F.col(attrs[0]).isNotNull())
    order = F.struct(*[o.alias(f"o{i}") for i, o in enumerate(ss.first_row_order())])
    return r.groupBy(key).agg(F.min(F.struct(order.alias("ord"), *[F.col(a) for a in attrs])).alias("__f")).select(
        key, F.col("__f.ord").alias("ord"), *[F.col(f"__f.{a}").alias(a) for a in attrs]
    )


def _merge_first(previous: DataFrame | None, batch: DataFrame, key: str, attrs: Sequence[str]) -> DataFrame:
    if previous is None:
        return batch
    both = previous.select(key, "ord", *attrs).unionByName(batch.select(key, "ord", *attrs))
    return both.groupBy(key).agg(F.min(F.struct("ord", *attrs)).alias("__f")).select(
        key, F.col("__f.ord").alias("ord"), *[F.col(f"__f.{a}").alias(a) for a in attrs]
    )


def _changed_keys(previous: DataFrame | None, current: DataFrame, key: str, attrs: Sequence[str]) -> DataFrame:
    """Natural keys that are new or whose attributes changed."""
    cur = current.select(key, F.struct(*attrs).alias("__a"))
    if previous is None:
        return cur.select(key)
    prev = previous.select(key, F.struct(*attrs).alias("__p"))
    return cur.join(prev, key, "left").where(~F.col("__a").eqNullSafe(F.col("__p"))).select(key)


PRODUCT_ATTRS = ("product_name", "brand", "category", "subcategory", "manufacturer")
CUSTOMER_ATTRS = ("customer_name", "segment")
SALE_YEAR = "sale_year"
#: Database ids of one part of the source.
ID_RANGE = 100_000
PARTS = "part string, n bigint, checksum decimal(38,0)"


def apply_batch(spark: SparkSession, base: str, batch: str, done: Sequence[str]) -> None:
    """Apply the staged batch ``batch`` on top of the finished ones.

    Work per batch is proportional to the batch, the dimensions and the
    years it touches: first rows are merged, not recomputed; history is read
    only for the changed members' keys (to find their years) and for the
    affected years (to rebuild their summary).
    """
    previous_batch = done[-1] if done else None
    history = _staged(spark, base).where(F.col("batch").isin(*done, batch))
    batch_rows = history.where(F.col("batch") == batch)

    def prev(name: str) -> DataFrame | None:
        return read_if_stored(spark, f"{base}/dims/{previous_batch}/{name}") if previous_batch else None

    def store(name: str, df: DataFrame) -> DataFrame:
        path = f"{base}/dims/{batch}/{name}"
        write_table(df, path)
        return spark.read.parquet(path)

    first_products = store("FirstProduct", _merge_first(prev("FirstProduct"), _first_rows(batch_rows, "sku", PRODUCT_ATTRS), "sku", PRODUCT_ATTRS))
    first_customers = store("FirstCustomer", _merge_first(prev("FirstCustomer"), _first_rows(batch_rows, "customer_id", CUSTOMER_ATTRS, named_only=True), "customer_id", CUSTOMER_ATTRS))
    batch_dims = ss.build_dimensions(batch_rows.drop("batch", SALE_YEAR))

    def union_members(name: str, fresh: DataFrame, cols: Sequence[str]) -> DataFrame:
        p = prev(name)
        return fresh.select(*cols) if p is None else p.select(*cols).unionByName(fresh.select(*cols)).distinct()

    products = first_products.select(
        F.col("sku").alias("ProductoSKU"), F.col("product_name").alias("ProductoNombre"), F.col("brand").alias("Marca"),
        F.col("category").alias("Categoria"), F.col("subcategory").alias("Subcategoria"), F.col("manufacturer").alias("Fabricante"),
    )
    dims = {
        "DimFecha": store("DimFecha", union_members("DimFecha", batch_dims.dates, batch_dims.dates.columns)),
        "DimProducto": store("DimProducto", keep_keys(products, prev("DimProducto"), ["ProductoSKU"], "ProductoId")),
        "DimLocalizacion": store("DimLocalizacion", keep_keys(
            union_members("DimLocalizacion", batch_dims.locations, ["Departamento", "Municipio"]),
            prev("DimLocalizacion"), ["Departamento", "Municipio"], "LocalizacionId")),
        "DimCanal": store("DimCanal", keep_keys(
            union_members("DimCanal", batch_dims.channels, ["CanalVenta"]), prev("DimCanal"), ["CanalVenta"], "CanalId")),
    }
    customers = first_customers.where(F.length("customer_id") <= 20).select(
        F.col("customer_id").alias("ClienteId"), F.col("customer_name").alias("ClienteNombre"),
        F.col("segment").alias("SegmentoCliente"),
    )

    # Years to rebuild: those of the batch, and those of earlier rows whose
    # product or customer gained a member or changed attributes.
    changed_skus = _changed_keys(prev("FirstProduct"), first_products, "sku", PRODUCT_ATTRS)
    changed_customers = _changed_keys(prev("FirstCustomer"), first_customers, "customer_id", CUSTOMER_ATTRS)
    touched = (
        batch_rows.select(SALE_YEAR)
        .unionByName(history.join(changed_skus, "sku", "left_semi").select(SALE_YEAR))
        .unionByName(history.join(changed_customers, "customer_id", "left_semi").select(SALE_YEAR))
        .distinct()
    )
    years = [r[0] for r in touched.collect()]  # one row per year: a small list
    cond = F.lit(False)
    if any(y is not None for y in years):
        cond = F.col(SALE_YEAR).isin(*[y for y in years if y is not None])
    if None in years:
        cond = cond | F.col(SALE_YEAR).isNull()
    affected = history.where(cond).drop("batch", SALE_YEAR)

    sd = ss.SalesDimensions(dims["DimFecha"], customers, dims["DimProducto"], dims["DimLocalizacion"], dims["DimCanal"], customers.where(F.lit(False)))
    fact, _ = ss.build_fact(affected, sd)
    star = ss.SalesStar(sd.dates, sd.customers, sd.products, sd.locations, sd.channels, fact)
    overwrite_partitions(olap.sales_summary(star), f"{base}/summary", ["Anio"])
    log = spark.createDataFrame([(batch, batch)], "finished string, batch string")
    overwrite_partitions(log, f"{base}/done", ["batch"])


def _staged(spark: SparkSession, base: str) -> DataFrame:
    cols = ", ".join(f"{c} {t}" for c, t in src.SALE_COLUMNS)
    return read_stored(spark, f"{base}/staged", f"{cols}, batch string, {SALE_YEAR} int")


def _database_part(txn_id: Column) -> Column:
    """Name of the range of ids in which a database row lies."""
    return F.concat(F.lit("id:"), F.floor(txn_id / ID_RANGE))


def source_parts(txns: DataFrame, lines: DataFrame) -> DataFrame:
    """(part, n, checksum) of each range of database ids and each feed file."""
    rows = txns.select(_database_part(F.col("txn_id")).alias("part"), F.xxhash64(*txns.columns).alias("h")).union(
        lines.select(F.concat(F.lit("file:"), "file_name"), F.xxhash64(*lines.columns))
    )
    return rows.groupBy("part").agg(F.count("*").alias("n"), F.sum(F.col("h").cast("decimal(38,0)")).alias("checksum"))


def refresh(spark: SparkSession, base: str, txns: DataFrame, lines: DataFrame) -> DataFrame:
    """Load the rows of ``txns`` and ``lines`` that are new and return the
    stored summary. A caller that passes only part of the input gets the same
    summary once all parts have been passed, in any order."""
    done = done_batches(spark, base)
    staged = _staged(spark, base)
    # An unfinished batch keeps its number, so that its rows are never mixed up with later ones.
    last = staged.agg(F.max("batch")).head()[0]
    batch = f"b{int(last[1:]) + 1 if last else 1:08d}"
    seen = read_stored(spark, f"{base}/parts/{done[-1] if done else 'none'}", PARTS)
    delivered = source_parts(txns, lines)
    write_table(delivered.union(seen.join(delivered, "part", "left_anti")), f"{base}/parts/{batch}")
    changed = read_stored(spark, f"{base}/parts/{batch}", PARTS).join(seen, ["part", "n", "checksum"], "left_anti").select("part")
    if not changed.isEmpty():
        _stage_new(changed, staged.where(F.col("batch").isin(*done)), txns, lines, base, batch)
        if not _staged(spark, base).where(F.col("batch") == batch).isEmpty():
            apply_batch(spark, base, batch, done)
    whole = (*olap.INT_MEASURES, "NumTransacciones")
    measures = ", ".join(f"{n} {'bigint' if n in whole else olap.MONEY}" for n in olap.measure_columns())
    schema = f"Anio int, Mes int, Categoria string, Departamento string, CanalVenta string, {measures}"
    return read_stored(spark, f"{base}/summary", schema)


def _stage_new(changed: DataFrame, loaded: DataFrame, txns: DataFrame, lines: DataFrame, base: str, batch: str) -> None:
    """Store the sales of the ``changed`` parts that are not among the ``loaded`` ones."""

    def of_changed(rows: DataFrame, part: Column) -> DataFrame:
        return rows.withColumn("part", part).join(changed, "part", "left_semi").drop("part")

    of_feed = F.concat(F.lit("file:"), F.regexp_extract("source_ref", r"^(.*):\d+$", 1))
    of_sale = F.when(F.col("source") == "database", _database_part(F.col("source_ref").try_cast("bigint"))).otherwise(of_feed)
    merged = src.merge_sources(
        src.extract_database(of_changed(txns, _database_part(F.col("txn_id")))),
        src.parse_feed_lines(of_changed(lines, F.concat(F.lit("file:"), "file_name")))[0],
    )
    new = merged.join(of_changed(loaded, of_sale).select("source", "source_ref"), ["source", "source_ref"], "left_anti")
    new = new.select(*(c for c, _ in src.SALE_COLUMNS), F.lit(batch).alias("batch"), F.year("sale_date").alias(SALE_YEAR))
    overwrite_partitions(new, f"{base}/staged", ["batch", SALE_YEAR])
