"""Jobs compared with their reference SQL run by DuckDB over the same tables (sf0.01)."""

import os

import duckdb
import pytest

from bodega.jobs import flights, sales
from bodega.plans import flight_cleaning, sales_sources


@pytest.fixture(scope="module")
def root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def duck(root, sql, tables):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).fetchall()


def test_gender_value_counts(spark, root):
    expected = duck(root, flight_cleaning.GENDER_VALUE_COUNTS_SQL, ["flight_records_raw"])
    got = [tuple(r) for r in flights.gender_value_counts(spark, root).collect()]
    assert got == [tuple(r) for r in expected]


def test_cleaning_row_counts(spark, root):
    expected = sorted(duck(root, flight_cleaning.CLEANING_ROW_COUNTS_SQL, ["flight_records_raw"]))
    got = sorted(tuple(r) for r in flights.cleaning_row_counts(spark, root).collect())
    assert got == expected


def test_extract_sales_database(spark, root):
    expected = sorted(map(str, duck(root, sales_sources.EXTRACT_DATABASE_SQL, ["retail_txns"])))
    got = sorted(str(tuple(r)) for r in sales.extract_sales_database(spark, root).collect())
    assert got == expected


def test_calendar_rebuild_equals_stored_calendar(spark, root):
    from bodega.jobs.extras import calendar_dimension

    built = calendar_dimension(spark, root)
    stored = spark.read.parquet(f"{root}/calendar_days.parquet").select(*built.columns)
    assert built.exceptAll(stored).count() == 0 and stored.exceptAll(built).count() == 0
