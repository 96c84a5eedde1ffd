"""Manifest, file selection and the recency rule."""

from __future__ import annotations

import datetime as dt

from landgate.operators import manifest as mf

FLOWS = "flow_id long, entity string, source_format string, raw_path string, days_back double"


def listing(spark, rows):
    return spark.createDataFrame(rows, "file_id long, flow_id long, uri string, size_bytes long, updated_at timestamp, "
                                       "generation long")


def test_manifest_collapses_repeats_and_keeps_text(spark):
    t = dt.datetime(2026, 12, 1, 10, 0)
    files = listing(spark, [
        (1, 1, "gs://b/f/dt=1/a b [1] (copia) é.parquet", 5, t, 1),
        (1, 1, "gs://b/f/dt=1/a b [1] (copia) é.parquet", 5, t, 1),
        (2, 1, "gs://other/x.parquet", 0, t, 1),
    ])
    flows = spark.createDataFrame([(1, "f", "parquet", "gs://b/f/", 1.0)], FLOWS)
    rows = {r.file_id: r for r in mf.file_manifest(files, flows).collect()}
    assert len(rows) == 2
    assert rows[1].rel_path == "dt=1/a b [1] (copia) é.parquet"
    assert rows[2].rel_path is None


def test_select_drops_only_markers_and_placeholders(spark):
    t = dt.datetime(2026, 12, 1)
    files = listing(spark, [(1, 1, "gs://b/f/_SUCCESS", 0, t, 1), (2, 1, "gs://b/f/dt=1/", 0, t, 1),
                            (3, 1, "gs://b/f/_x.parquet", 9, t, 1), (4, 1, "gs://b/f/_success", 0, t, 1)])
    flows = spark.createDataFrame([(1, "f", "parquet", "gs://b/f/", 1.0)], FLOWS)
    kept = {r.file_id for r in mf.select_files(mf.file_manifest(files, flows)).collect()}
    assert kept == {3, 4}
    twice = mf.select_files(mf.select_files(mf.file_manifest(files, flows)))
    assert {r.file_id for r in twice.collect()} == kept


def test_recency_compares_calendar_days(spark):
    rows = [
        (1, 1, "gs://b/f/a", 1, dt.datetime(2024, 1, 25, 0, 0, 0), 1),
        (2, 1, "gs://b/f/b", 1, dt.datetime(2024, 1, 24, 23, 59, 59, 999999), 1),
        (3, 1, "gs://b/f/c", 1, dt.datetime(2024, 2, 3, 0, 0), 1),
        (4, 2, "gs://b/g/a", 1, dt.datetime(2024, 1, 30, 0, 0), 1),
        (5, 2, "gs://b/g/b", 1, dt.datetime(2024, 1, 29, 23, 0), 1),
    ]
    flows = spark.createDataFrame([(1, "f", "parquet", "gs://b/f/", 5.0), (2, "g", "parquet", "gs://b/g/", 0.9)], FLOWS)
    selected = mf.select_files(mf.file_manifest(listing(spark, rows), flows))
    kept = {r.file_id for r in mf.recent_files(selected, flows, dt.date(2024, 1, 30)).collect()}
    assert kept == {1, 3, 4}


def test_landing_volume_counts_markers_and_zero_byte_files(spark):
    t = dt.datetime(2026, 12, 1, 23, 0)
    files = listing(spark, [(1, 1, "gs://b/f/_SUCCESS", 0, t, 1), (2, 1, "gs://b/f/a.parquet", 0, t, 1),
                            (3, 1, "gs://b/f/b.parquet", 7, t, 1), (3, 1, "gs://b/f/b.parquet", 7, t, 1)])
    flows = spark.createDataFrame([(1, "f", "parquet", "gs://b/f/", 1.0)], FLOWS)
    r = mf.landing_volume_daily(files, flows).collect()[0]
    assert (r.n_objects, r.n_data_files, r.n_markers, r.zero_byte_files, r.total_bytes) == (3, 2, 1, 1, 7)
