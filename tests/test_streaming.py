"""Streaming ingest on small made-up flight rows."""

import os

import pyarrow as pa
import pyarrow.parquet as pq

from bodega.plans import flight_cleaning as fc
from bodega.streaming import ingest
from tests.rawflights import row


def arrive(rows, path):
    """Write one arriving file of raw rows (all text)."""
    cols = list(fc.RAW_COLUMNS)
    table = pa.table({c: pa.array([r[c] for r in rows], pa.string()) for c in cols})
    pq.write_table(table, path)


def test_landing_keeps_each_distinct_row_once_across_batches_and_restarts(spark, scratch_dir):
    src = os.path.join(scratch_dir, "in")
    first = [row(record_id="1"), row(record_id="1"), row(record_id="2", passenger_age="NA")]
    second = [row(record_id="1"), row(record_id="3", passenger_age="N/A")]
    os.makedirs(src)
    arrive(first, os.path.join(src, "part1.parquet"))
    table, checkpoint = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "ckpt")

    def run():
        raw = ingest.flight_stream(spark, src, files_per_batch=1)
        ingest.start_flight_landing(raw, table, checkpoint).awaitTermination()
        return sorted((r.record_id, r.passenger_age) for r in spark.read.parquet(table).collect())

    assert run() == [(1, 30), (2, None)]
    arrive(second, os.path.join(src, "part2.parquet"))
    # Row 1 repeats across batches; rows 2 and 3 differ only in their NA spelling.
    assert run() == [(1, 30), (2, None), (3, None)]
    assert run() == [(1, 30), (2, None), (3, None)]


def test_on_time_counts_include_late_rows_and_repeats(spark):
    rows = [
        row(record_id="1", departure_datetime="2024-03-04 10:00:00", status="ON_TIME"),
        row(record_id="1", departure_datetime="2024-03-04 10:00:00", status="ON_TIME"),
        row(record_id="2", departure_datetime="04/03/2024 22:00", status="DELAYED", booking_datetime="2023-01-01 00:00:00"),
        row(record_id="3", departure_datetime="TBD"),
        row(record_id="4", seat=None),
    ]
    cols = list(fc.RAW_COLUMNS)
    raw = spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], ", ".join(f"{c} string" for c in cols))
    out = [(str(r.departure_date), r.airline_code, r.flights, r.on_time) for r in ingest.on_time_counts(raw).collect()]
    assert out == [("2024-03-04", "AA", 3, 2)]


def test_feed_stream_keeps_parsed_lines_for_both_tables(spark, scratch_dir, monkeypatch):
    # Made-up lines: one has too few fields, one has nothing in its 20 fields.
    lines = [("a.comp", 2, "a|b"), ("a.comp", 3, "|" * 19)]
    schema = "file_name string, line_no int, line string"
    spark.createDataFrame(lines, schema).write.parquet(f"{scratch_dir}/in")
    write, plans = ingest.overwrite_partitions, []

    def noted(df, *args):
        plans.append(df._jdf.queryExecution().withCachedData().toString())
        write(df, *args)

    monkeypatch.setattr(ingest, "overwrite_partitions", noted)
    rows, rejects = f"{scratch_dir}/rows", f"{scratch_dir}/rejects"
    stream = spark.readStream.schema(schema).parquet(f"{scratch_dir}/in")
    ingest.start_feed_ingest(stream, rows, rejects, f"{scratch_dir}/checkpoint").awaitTermination()
    assert [r.source_ref for r in spark.read.parquet(rows).collect()] == ["a.comp:3"]
    assert [tuple(r.reasons) for r in spark.read.parquet(rejects).collect()] == [("field_count",)]
    # Lines are split into fields below the kept table only.
    assert len(plans) == 2 and all("split(" not in plan.split("InMemoryRelation")[0] for plan in plans)
