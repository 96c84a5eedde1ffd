"""Long fields, odd object names, guarded overwrites and run counters on real files. All rows are made up."""

from __future__ import annotations

import json
import os

import pytest

from landgate.functions.csv_fields import parse_records
from landgate.sources.locations import resolve
from landgate.streaming.ingest import file_stream, ingest_files


def test_long_quoted_fields_parse(spark):
    notes = ['"' + "x" * (1 << 20) + '"', '"' + '""' * 100_000 + '"', '"' + "y" * 5_000]
    lines = spark.createDataFrame([(1, i + 2, f"a,1,2026-10-01,Enviado,1.5,EUR,{n}", ",") for i, n in enumerate(notes)],
                                  "file_id long, line_no int, line string, sep string")
    rows = parse_records(lines, known_seps=[","]).orderBy("line_no").collect()
    assert [r.problem for r in rows] == [None, None, "unclosed_quote"]
    assert rows[0].fields[6] == "x" * (1 << 20) and rows[1].fields[6] == '"' * 100_000


def test_records_are_split_once(spark):
    lines = spark.createDataFrame([(1, 2, "a", ",")], "file_id long, line_no int, line string, sep string")
    plan = parse_records(lines, known_seps=[","])._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all") <= 2


def test_locations_keep_names_as_they_are():
    assert resolve("/a/b#1 %20.parquet")[1] == "/a/b#1 %20.parquet"
    assert resolve("file:///a/b c")[1] == "/a/b c"


def test_every_batch_of_a_long_run_is_counted(spark, scratch):
    spark.range(130).repartition(130, "id").write.option("maxRecordsPerFile", 1).parquet(f"{scratch}/in")
    stream = file_stream(spark, f"{scratch}/in", "id long", max_files_per_trigger=1)
    assert ingest_files(stream, [], f"{scratch}/out", f"{scratch}/state") == 130
    assert spark.read.parquet(f"{scratch}/out").count() == 130
