"""Repeated message rows are counted by tasks whose share of the rows is bounded."""

from __future__ import annotations

import datetime as dt

from landgate.operators import messages as m


def test_tasks_grow_in_number_with_the_rows(spark, monkeypatch):
    monkeypatch.setattr(m, "ROWS_PER_TASK", 10)
    at = dt.datetime(2026, 11, 1, 10)
    made_up = spark.createDataFrame(
        [(str(i % 50), 1, " 7 ", "2026-11-01", "Enviado", "sms", None, (f"n{i % 50}",), ["t"], at) for i in range(60)],
        "comm_id string, file_id long, user_id string, fecha string, estado string, channel string, subject string, "
        "recipient struct<name:string>, tags array<string>, event_at timestamp")
    distinct = m.dedupe_communications(made_up)
    assert distinct.rdd.getNumPartitions() == 6
    assert sorted((int(r.comm_id), r.n_copies) for r in distinct.collect()) == [(i, 2 if i < 10 else 1) for i in range(50)]
