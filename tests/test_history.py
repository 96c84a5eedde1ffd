"""Table metrics from commit histories: ordering, ties, missing keys and maintenance-only tables."""

from __future__ import annotations

import datetime as dt

from landgate.operators import history as h

SCHEMA = "table_path string, version long, committed_at timestamp, operation string, operation_metrics map<string,string>"
T0 = dt.datetime(2026, 10, 1)


def history(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_ties_break_by_version_and_maintenance_is_ignored(spark):
    rows = [("t", 0, T0, "WRITE", {"numOutputRows": "5"}),
            ("t", 1, T0, "DELETE", {"numDeletedRows": "2"}),
            ("t", 2, T0 + dt.timedelta(hours=1), "OPTIMIZE", {}),
            ("m", 0, T0, "VACUUM START", {}), ("m", 1, T0, "VACUUM END", {})]
    last = {r.table_path: r for r in h.last_operation(history(spark, rows)).collect()}
    assert (last["t"].operation, last["t"].version) == ("DELETE", 1)
    assert (last["m"].operation, last["m"].version, last["m"].committed_at) == (None, None, None)


def test_latest_metric_zero_null_and_negative(spark):
    rows = [("a", 0, T0, "DELETE", {"numDeletedRows": "-1"}),
            ("b", 0, T0, "DELETE", {"other": "3"}),
            ("c", 0, T0, "DELETE", {"numDeletedRows": "unknown"}),
            ("d", 0, T0, "WRITE", {"numOutputRows": "3"})]
    got = {r.table_path: r.value for r in h.latest_metric(history(spark, rows)).collect()}
    assert got == {"a": -1, "b": None, "c": None, "d": 0}


def test_table_metrics_branches(spark):
    rows = [("merge", 0, T0, "WRITE", {"numOutputRows": "10"}),
            ("merge", 1, T0 + dt.timedelta(1), "MERGE", {"numTargetRowsUpdated": "3", "numTargetRowsInserted": ""}),
            ("write", 0, T0, "DELETE", {"numDeletedRows": "4"}),
            ("write", 1, T0 + dt.timedelta(1), "WRITE", {"numOutputRows": "7"}),
            ("nodelete", 0, T0, "WRITE", {"numOutputRows": "1"}),
            ("maint", 0, T0, "OPTIMIZE", {})]
    got = {r.table_path: tuple(r)[1:] for r in h.table_metrics(history(spark, rows)).collect()}
    assert got["merge"] == ("MERGE", 3, None, None, None)
    assert got["write"] == ("WRITE", None, None, 7, 4)
    assert got["nodelete"] == ("WRITE", None, None, 1, 0)
    assert got["maint"] == (None, None, None, 0, 0)


def test_history_integrity_counts_gaps_repeats_and_order(spark):
    rows = [("t", 0, T0, "WRITE", {}), ("t", 0, T0, "WRITE", {}), ("t", 2, T0 - dt.timedelta(1), "WRITE", {}),
            ("t", 3, T0 - dt.timedelta(1), "OPTIMIZE", {})]
    r = h.history_integrity(history(spark, rows)).collect()[0]
    assert (r.n_versions, r.max_version, r.missing_versions, r.repeated_rows, r.out_of_order, r.tied,
            r.maintenance_only) == (3, 3, 1, 1, 1, 1, False)


def test_predecessors_cross_version_blocks(spark):
    # versions straddle block edges and skip whole blocks; out-of-order commits sit on the edges
    versions = [0, 1, 1023, 1024, 1030, 5000, 5001]
    times = {0: 0, 1: 1, 1023: 2, 1024: 1, 1030: 3, 5000: 2, 5001: 2}
    rows = [("t", v, T0 + dt.timedelta(hours=times[v]), "WRITE", {}) for v in versions]
    r = h.history_integrity(history(spark, rows)).collect()[0]
    assert (r.n_versions, r.max_version, r.missing_versions, r.out_of_order, r.tied) == (7, 5001, 4995, 2, 1)
