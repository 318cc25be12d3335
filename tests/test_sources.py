"""Round trips of readers and writers through fresh folders."""

import glob
import os

from pyspark.sql import functions as F

from bodega.functions.text import NA_TOKENS
from bodega.plans.calendar import calendar
from bodega.plans.sales_sources import FEED_FIELDS, parse_feed_lines
from bodega.sources.files import read_csv, read_lines
from bodega.sources.sinks import add_column, append_rows, create_tables, full_refresh, write_table


def test_read_csv_na_tokens(spark, scratch_dir):
    path = os.path.join(scratch_dir, "in.csv")
    with open(path, "w") as fh:
        fh.write("a,b\n")
        for t in NA_TOKENS:
            fh.write(f"{t},x\n")
        fh.write("NAN,\n")
    rows = read_csv(spark, path, ["a", "b"]).collect()
    assert [r.a for r in rows[:-1]] == [None] * len(NA_TOKENS)
    assert (rows[-1].a, rows[-1].b) == ("NAN", None)


def test_feed_files_read_like_the_line_table(spark, scratch_dir):
    header = "|".join(n for n, _ in FEED_FIELDS)
    # Made-up feed content: one good line, one short line, a blank line.
    good = "2024-01-03|CL1|Uno|Seg|SKU-1|P|M|Cat|Sub|Dep|Mun|Tienda|5|10|5|9.40|6.08|0.00|47.00|16.60"
    with open(os.path.join(scratch_dir, "fab1_202401_001.comp"), "w") as fh:
        fh.write(header + "\n" + good + "\n" + "2024-01-03|CL1\n\n")
    with open(os.path.join(scratch_dir, "notes.txt"), "w") as fh:
        fh.write("not a feed\n")
    lines = read_lines(spark, scratch_dir, "*.{comp,vent}")
    got = sorted((r.file_name, r.line_no, r.line) for r in lines.collect())
    assert got == [
        ("fab1_202401_001.comp", 1, header),
        ("fab1_202401_001.comp", 2, good),
        ("fab1_202401_001.comp", 3, "2024-01-03|CL1"),
        ("fab1_202401_001.comp", 4, ""),
    ]
    rows, rejects = parse_feed_lines(lines)
    assert [r.source_ref for r in rows.collect()] == ["fab1_202401_001.comp:2"]
    assert [r.reasons for r in rejects.collect()] == [["field_count"]]


def test_refresh_append_create_and_add_column(spark, scratch_dir):
    df = spark.createDataFrame([(1, "a")], "id int, v string")
    full_refresh(spark, [("t", df)], scratch_dir)
    full_refresh(spark, [("t", df)], scratch_dir)
    assert spark.read.parquet(f"{scratch_dir}/t").count() == 1
    append_rows(df, f"{scratch_dir}/t")
    assert spark.read.parquet(f"{scratch_dir}/t").count() == 2
    create_tables(spark, scratch_dir, {"e": df.schema})
    assert spark.read.parquet(f"{scratch_dir}/e").count() == 0
    added = add_column(spark, "bodega_test_t", f"{scratch_dir}/t", "extra", "string")
    assert added.where(F.col("extra").isNull()).count() == 2


def test_calendar_rule(spark):
    rows = {r.cal_date.isoformat(): (r.week, r.day_of_week) for r in calendar(spark, "2023-01-01", "2024-12-31").collect()}
    assert len(rows) == 731
    assert rows["2023-01-01"] == (52, 6)
    assert rows["2024-02-29"] == (9, 3)
    assert rows["2024-12-30"] == (1, 0)


def test_line_numbers_survive_many_splits(spark, scratch_dir):
    path = os.path.join(scratch_dir, "big.comp")
    with open(path, "w") as fh:
        for i in range(1, 20001):
            fh.write(f"line {i}\r\n" if i % 2 else f"line {i}\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        lines = read_lines(spark, scratch_dir, "*.comp")
        got = {r.line_no: r.line for r in lines.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert len(got) == 20000
    assert got[1] == "line 1\r" and got[2] == "line 2" and got[20000] == "line 20000"
    assert all(got[i].rstrip("\r") == f"line {i}" for i in range(1, 20001))


def test_a_feed_line_is_split_once(spark, scratch_dir):
    """Filters on what a line holds must not parse it again for every field."""
    spark.createDataFrame([("a.comp", 2, "x")], "file_name string, line_no int, line string").write.parquet(f"{scratch_dir}/lines")
    for df in parse_feed_lines(spark.read.parquet(f"{scratch_dir}/lines")):
        assert df._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1


def test_written_ids_take_less_room_than_their_text(spark, scratch_dir):
    ids = spark.range(0, 20_000, 1, 1).select(F.sha2(F.col("id").cast("string"), 256).alias("key"))
    write_table(ids, f"{scratch_dir}/ids")
    stored = sum(os.path.getsize(f) for f in glob.glob(f"{scratch_dir}/ids/*.parquet"))
    assert stored < 0.7 * 64 * 20_000
