"""Values at the edges: exact rounding, odd ages, times and feeds. All rows are made up."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from bodega.functions.math import rounded_quotient
from bodega.operators.aggregate import share_of_total
from bodega.operators.lookup import lookup_key
from bodega.plans import flight_cleaning as fc
from bodega.plans import snapshot
from bodega.plans.flight_model import airline_catalog
from bodega.plans.sales_sources import parse_feed_lines


def test_quotients_are_rounded_once(spark):
    rows = [("99.99", "20000"), ("5001.00", "100.01"), ("-1", "200"), ("1", "200"), ("1", "0"), (None, "1"), ("7", "-2")]
    df = spark.createDataFrame([(a and Decimal(a), Decimal(b)) for a, b in rows], "a decimal(38,2), b decimal(38,2)")
    got = [r[0] for r in df.select(rounded_quotient(F.col("a"), F.col("b"))).collect()]
    assert got == [Decimal("0.00"), Decimal("50.00"), Decimal("-0.01"), Decimal("0.01"), None, None, Decimal("-3.50")]
    counts = spark.createDataFrame([("x", 5001), ("y", 5000)], "g string, n bigint")
    shares = {r.g: r.p for r in share_of_total(counts, "n", "p", scale=2).collect()}
    assert shares == {"x": Decimal("50.00"), "y": Decimal("50.00")}


def test_snapshot_time_does_not_depend_on_the_session_zone(spark):
    # 02:30 does not exist on this day in New York.
    rows = spark.createDataFrame([(1, " 007", dt.datetime(2024, 3, 10, 2, 30, 0, 1500))], "request_id bigint, carnet string, requested_at timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = snapshot.snapshot_rows(rows).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [tuple(r) for r in got] == [("007", "2024-03-10T02:30:00.001500+00:00", "20240310T023000Z")]


def test_an_age_beyond_integers_counts_as_missing(spark):
    df = spark.createDataFrame([("99999999999",), ("34.0",), (None,)], "passenger_age string")
    assert [r[0] for r in df.select(fc.age_in_years()).collect()] == [None, 34.0, None]


def test_airlines_without_code_are_one_rejected_member(spark):
    rows = [(1, "AA", "Uno"), (2, None, "Dos"), (3, None, "Tres"), (4, "BB", None)]
    members, rejects = airline_catalog(spark.createDataFrame(rows, "record_id bigint, airline_code string, airline_name string"))
    assert [(r.airline_code, r.airline_name) for r in members.collect()] == [("AA", "Uno")]
    assert {(r.airline_code, *r.reasons) for r in rejects.collect()} == {
        (None, "missing:codigo_aerolinea"), ("BB", "missing:nombre_aerolinea"),
    }


def test_every_feed_line_is_accepted_rejected_header_or_empty(spark):
    good = "2025-01-05|C|N|S|K|P|M|C|S|D|M|T|1|2|1|1.00|1.00|0.00|1.00|0.00"
    lines = [(f, i, t) for f in ("a.comp", "a.COMP", "b.txt") for i, t in enumerate(["header", good, "", "short"], 1)]
    rows, rejects = parse_feed_lines(spark.createDataFrame(lines, "file_name string, line_no int, line string"))
    reasons = sorted((r.file_name, r.line_no, *r.reasons) for r in rejects.collect())
    assert rows.count() == 1
    assert reasons == [
        ("a.COMP", 2, "unknown_format"), ("a.COMP", 4, "unknown_format"), ("a.comp", 4, "field_count"),
        ("b.txt", 2, "unknown_format"), ("b.txt", 4, "unknown_format"),
    ]


def test_a_hot_key_is_split_in_a_lookup(spark):
    changed = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.shuffle.partitions": "8",
    }
    before = {k: spark.conf.get(k, None) for k in changed}
    for k, v in changed.items():
        spark.conf.set(k, v)
    try:
        facts = spark.range(0, 200_000, 1, 8).select(F.when(F.col("id") % 10 > 0, 7).otherwise(F.col("id")).alias("code"), "id")
        members = spark.range(1000).select(F.col("id").alias("natural"), (F.col("id") + 1).alias("key"))
        joined = lookup_key(facts, members, {"code": "natural"}, "key")
        assert joined.filter("code = 7 AND key = 8").count() == 180_000
        joined.collect()
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
