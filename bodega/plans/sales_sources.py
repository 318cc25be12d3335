"""Sales sources in one typed layout: the transactional database table and
the manufacturers' pipe-delimited feed files (``.comp`` and ``.vent``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bodega.functions.parse import parse_strict_decimal, parse_strict_int
from bodega.functions.text import strip_or_null

# The common sale layout (column, Spark type), in order.
SALE_COLUMNS: tuple[tuple[str, str], ...] = (
    ("source", "string"), ("source_ref", "string"), ("sale_date", "date"),
    ("customer_id", "string"), ("customer_name", "string"), ("segment", "string"),
    ("sku", "string"), ("product_name", "string"), ("brand", "string"),
    ("category", "string"), ("subcategory", "string"), ("manufacturer", "string"),
    ("department", "string"), ("municipality", "string"), ("channel", "string"),
    ("quantity", "int"), ("opening_stock", "int"), ("closing_stock", "int"),
    ("unit_price", "decimal(10,2)"), ("unit_cost", "decimal(10,2)"), ("discount", "decimal(10,2)"),
    ("net_amount", "decimal(10,2)"), ("margin", "decimal(10,2)"),
)
TEXT_COLUMNS = tuple(c for c, t in SALE_COLUMNS if t == "string" and c not in ("source", "source_ref"))

# Header of the feed files: field names in order, and the sale column each fills.
FEED_FIELDS: tuple[tuple[str, str], ...] = (
    ("fecha", "sale_date"), ("cliente_id", "customer_id"), ("cliente_nombre", "customer_name"),
    ("segmento", "segment"), ("sku", "sku"), ("producto", "product_name"), ("marca", "brand"),
    ("categoria", "category"), ("subcategoria", "subcategory"), ("departamento", "department"),
    ("municipio", "municipality"), ("canal", "channel"), ("cantidad", "quantity"),
    ("inventario_inicial", "opening_stock"), ("inventario_final", "closing_stock"),
    ("precio_unitario", "unit_price"), ("costo_unitario", "unit_cost"), ("descuento", "discount"),
    ("importe_neto", "net_amount"), ("margen", "margin"),
)
INTEGER_FIELDS = ("cantidad", "inventario_inicial", "inventario_final")
DECIMAL_FIELDS = ("precio_unitario", "costo_unitario", "descuento", "importe_neto", "margen")

# Per feed format: file extension -> (source label, date pattern and shape,
# decimal separator, manufacturer).
FEED_FORMATS = {
    "comp": ("comp", r"^\d{4}-\d{2}-\d{2}$", "yyyy-MM-dd", ".", "Fabricante 1"),
    "vent": ("vent", r"^\d{2}/\d{2}/\d{4}$", "dd/MM/yyyy", ",", "Fabricante 2"),
}


def to_sale_layout(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in SALE_COLUMNS])


def extract_database(txns: DataFrame) -> DataFrame:
    """Database rows in the sale layout: text stripped, empty text NULL,
    everything else copied; nothing dropped or deduplicated."""
    out = txns.withColumns({c: strip_or_null(F.col(c)) for c in TEXT_COLUMNS}).withColumns(
        {"source": F.lit("database"), "source_ref": F.col("txn_id").cast("string")}
    )
    return to_sale_layout(out)


def _feed_kind(file_name: Column) -> Column:
    return F.regexp_extract(file_name, r"\.(comp|vent)$", 1)


def read_feed_lines(lines: DataFrame) -> DataFrame:
    """One row per feed line (file_name, line_no, line) in the sale layout, with a
    column ``rejected``: NULL, or (file_name, line_no, line, reasons) of a line that
    could not be read. Where both kinds are needed, this can be stored, so that lines
    are parsed once; :func:`split_feed_lines` takes them apart.

    Each line loses one trailing carriage return; line 1 (the header) and
    empty lines are skipped. A line must split on ``|`` into exactly 20
    fields; fields are stripped and empty means NULL. Integers must be plain
    digits, amounts may carry at most two decimals with the file's separator,
    and the date must be valid in the file's layout. Lines of a file whose name
    ends in neither .comp nor .vent are rejected as ``unknown_format``. Lines are independent,
    so a file may arrive across many batches.
    """
    kind = _feed_kind(F.col("file_name"))
    body = F.regexp_replace(F.col("line"), "\r$", "")
    base = (
        lines.withColumn("__kind", kind)
        .withColumn("__body", body)
        .where((F.col("line_no") != 1) & (F.col("__body") != ""))
        .withColumn("__f", F.split(F.col("__body"), r"\|", -1))
    )
    field = {name: strip_or_null(F.try_element_at(F.col("__f"), F.lit(i + 1))) for i, (name, _) in enumerate(FEED_FIELDS)}
    staged = base.withColumns({f"__v_{n}": e for n, e in field.items()}).withColumn("__n", F.size("__f"))

    def by_kind(fn) -> Column:
        expr = None
        for k, spec in FEED_FORMATS.items():
            e = fn(spec)
            expr = F.when(F.col("__kind") == k, e) if expr is None else expr.when(F.col("__kind") == k, e)
        return expr

    v = {n: F.col(f"__v_{n}") for n, _ in FEED_FIELDS}
    typed = {
        "__date": by_kind(lambda s: F.when(v["fecha"].rlike(s[1]), F.try_to_date(v["fecha"], s[2]))),
        **{f"__i_{n}": parse_strict_int(v[n]) for n in INTEGER_FIELDS},
        **{f"__d_{n}": by_kind(lambda s, n=n: parse_strict_decimal(v[n], s[3])) for n in DECIMAL_FIELDS},
    }
    staged = staged.withColumns(typed)
    checks = [(F.col("__date").isNull() & v["fecha"].isNotNull(), "bad_date")]
    checks += [(F.col(f"__i_{n}").isNull() & v[n].isNotNull(), f"bad_integer:{n}") for n in INTEGER_FIELDS]
    checks += [(F.col(f"__d_{n}").isNull() & v[n].isNotNull(), f"bad_decimal:{n}") for n in DECIMAL_FIELDS]
    field_reasons = F.array_sort(F.array_compact(F.array(*[F.when(c, F.lit(code)) for c, code in checks])))
    staged = staged.withColumn(
        "__reasons",
        F.when(F.coalesce(F.col("__kind"), F.lit("")) == "", F.array(F.lit("unknown_format")))
        .when(F.col("__n") != len(FEED_FIELDS), F.array(F.lit("field_count"))).otherwise(field_reasons),
    )
    # A filter on a computed column would be moved below it and parse the line again for
    # every mention of a field. It cannot move below a generated row.
    staged = staged.select(F.explode(F.array(F.struct("*"))).alias("__parsed")).select("__parsed.*")
    ok = F.size("__reasons") == 0
    out_cols = {
        "source": by_kind(lambda s: F.lit(s[0])),
        "source_ref": F.concat(F.col("file_name"), F.lit(":"), F.col("line_no").cast("string")),
        "manufacturer": by_kind(lambda s: F.lit(s[4])),
        "sale_date": F.col("__date"),
    }
    for name, col in FEED_FIELDS:
        if name == "fecha":
            continue
        if name in INTEGER_FIELDS:
            out_cols[col] = F.col(f"__i_{name}")
        elif name in DECIMAL_FIELDS:
            out_cols[col] = F.col(f"__d_{name}")
        else:
            out_cols[col] = v[name]
    rejected = F.when(~ok, F.struct("file_name", "line_no", "line", F.col("__reasons").alias("reasons")))
    parsed = staged.withColumns({"rejected": rejected, **out_cols})
    return parsed.select(*[F.col(c).cast(t).alias(c) for c, t in SALE_COLUMNS], "rejected")


def split_feed_lines(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(sale rows, rejected lines) of ``read_feed_lines``."""
    return parsed.where("rejected IS NULL").drop("rejected"), parsed.where("rejected IS NOT NULL").select("rejected.*")


def parse_feed_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(sale rows, rejected lines) from feed lines (file_name, line_no, line)."""
    return split_feed_lines(read_feed_lines(lines))


def merge_sources(*sources: DataFrame) -> DataFrame:
    """All sources in one table, matched by column name; duplicates kept."""
    out = None
    for s in sources:
        s = to_sale_layout(s)
        out = s if out is None else out.unionByName(s)
    return out


# Reference SQL (DuckDB, over retail_txns) for the database extract: text
# trimmed of outer spaces with empty text as NULL, other columns copied.
EXTRACT_DATABASE_SQL = "SELECT 'database' AS source, CAST(txn_id AS VARCHAR) AS source_ref, sale_date, " + ", ".join(
    f"NULLIF(trim({c}), '') AS {c}" if c in TEXT_COLUMNS else c
    for c, _ in SALE_COLUMNS[3:]
) + " FROM retail_txns"
