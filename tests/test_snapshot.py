import datetime as dt

from bodega.plans import snapshot as snap


def test_snapshot_keeps_key_text_and_other_runs(spark, scratch_dir):
    at1 = dt.datetime(2024, 5, 1, 10, 0, 0, 123456)
    at2 = dt.datetime(2024, 5, 2, 11, 0, 0)
    first = spark.createDataFrame([(1, " 007 ", at1)], "request_id long, carnet string, requested_at timestamp_ntz")
    snap.write_run_snapshots(snap.snapshot_rows(first), scratch_dir)
    second = spark.createDataFrame(
        [(2, "007", at2), (3, "007", at2), (4, None, at2), (5, "  ", at2)],
        "request_id long, carnet string, requested_at timestamp_ntz",
    )
    snap.write_run_snapshots(snap.snapshot_rows(second), scratch_dir)
    snap.write_run_snapshots(snap.snapshot_rows(second), scratch_dir)
    rows = sorted(tuple(r) for r in snap.read_snapshots(spark, scratch_dir).collect())
    assert rows == [
        ("007", "2024-05-01T10:00:00.123456+00:00", "20240501T100000Z"),
        ("007", "2024-05-02T11:00:00.000000+00:00", "20240502T110000Z"),
    ]
