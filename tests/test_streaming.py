"""Streaming jobs on small made-up landings: exactly-once delivery and batch-equal results."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from landgate.session import task_count
from landgate.streaming import ingest as si

DDL = ("comm_id string, file_id bigint, user_id string, fecha string, estado string, channel string, subject string, "
       "recipient struct<name:string,address:struct<country:string,postal:string>>, tags array<string>, "
       "event_at timestamp")
T = dt.datetime(2026, 11, 1, 10, 0)


def messages(n_files=6):
    rows = []
    for f in range(1, n_files + 1):
        for i in range(5):
            state = ["enviado", " Leído ", "REBOTADO", None, "fallido"][(i + f) % 5]
            user = [" 7 ", "", None, "12"][(i * f) % 4]
            when = None if (i == 4 and f == 2) else T + dt.timedelta(hours=f + (i % 2))
            rows.append((f"c{i % 4}", f, user, "2026-11-01", state, "SMS", "s", None, None, when))
    rows.append(rows[0])
    return rows


def land(spark, folder, rows, wave):
    spark.createDataFrame(rows, DDL).repartition(2).write.mode("overwrite").parquet(f"{folder}/wave={wave}")


def test_per_batch_callback_is_idempotent(spark, scratch):
    rows = messages()
    src, out, ck = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ck"
    land(spark, src, rows, 0)
    si.ingest_per_batch(si.file_stream(spark, src, DDL, max_files_per_trigger=1), [], out, ck, "e")
    si.ingest_per_batch(si.file_stream(spark, src, DDL, max_files_per_trigger=1), [], out, ck, "e")
    data = spark.read.parquet(f"{out}/data")
    assert data.count() == len(rows) and data.select("batch_id").distinct().count() == 2
    runs = spark.read.parquet(f"{out}/runs")
    assert runs.agg(F.sum(F.col("operation_metrics")["numOutputRows"])).first()[0] == len(rows)


def test_stop_mid_run_and_restart_delivers_each_row_once(spark, scratch):
    import time

    rows = messages()
    src, sink, ck = f"{scratch}/src", f"{scratch}/sink", f"{scratch}/ck"
    for wave in range(3):
        land(spark, src, rows[wave * 10:(wave + 1) * 10] if wave < 2 else rows[20:], wave)
    first = (si.file_stream(spark, src, DDL, max_files_per_trigger=1).writeStream.format("parquet")
             .option("path", sink).option("checkpointLocation", ck).trigger(processingTime="1 second").start())
    deadline = time.time() + 60
    while not [p for p in first.recentProgress if p.get("numInputRows", 0) > 0] and time.time() < deadline:
        time.sleep(0.2)
    first.stop()
    si.ingest_files(si.file_stream(spark, src, DDL), [], sink, ck)
    got = spark.read.parquet(sink).drop("source_file")
    want = spark.createDataFrame(rows, DDL)
    assert got.count() == len(rows)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_files_of_a_batch_are_listed_by_few_tasks(spark, scratch):
    spark.range(40).repartition(40).write.parquet(f"{scratch}/landing")
    before = spark.conf.get(si.LISTING_TASKS)
    seen = []

    def deliver(batch, batch_id):
        seen.append((int(spark.conf.get(si.LISTING_TASKS)), batch.count()))

    stream = si.file_stream(spark, f"{scratch}/landing", "id long")
    assert si.run_until_caught_up(stream.writeStream.foreachBatch(deliver), f"{scratch}/checkpoint") == 40
    assert seen == [(task_count(spark), 40)]
    assert spark.conf.get(si.LISTING_TASKS) == before
