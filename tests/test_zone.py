"""A landing zone of two flows taken in again and again; all files are made up for the tests."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from landgate.plans.zone import process_zone, trusted_table
from landgate.sources.file_tables import loaded_rows

FLOWS = ("flow_id long, entity string, source_format string, contract_id long, raw_path string, error_path string, "
         "read_options map<string,string>")
HEADER = "comm_id;user_id;fecha;estado;cost;currency;note"


@pytest.fixture()
def zone(spark, tmp_path):
    flows = spark.createDataFrame([
        (1, "norte", "parquet", 1, f"{tmp_path}/raw/norte/", f"{tmp_path}/bad/norte", None),
        (2, "recibos", "csv", 3, f"{tmp_path}/raw/recibos", None, {"sep": ";"})], FLOWS)
    fields = spark.createDataFrame([(1, 0, ["comm_id"], "string"), (1, 1, ["n"], "bigint")],
                                   "contract_id long, ordinal int, path array<string>, data_type string")
    for day in ("norte/dt=1", "norte/dt=2", "recibos"):
        os.makedirs(f"{tmp_path}/raw/{day}")
    return str(tmp_path), flows, fields


def put(path, table, mtime):
    if isinstance(table, str):
        with open(path, "w") as f:
            f.write(table)
    else:
        pq.write_table(table, path, row_group_size=2)
    os.utime(path, (mtime, mtime))


def outcomes(spark, zone):
    root, flows, fields = zone
    done = process_zone(spark, flows, fields, f"{root}/home").collect()
    return {os.path.relpath(r.path, f"{root}/raw"): (r.outcome, r.reason, r.n_rows) for r in done}


def messages(ids):
    return pa.table({"N": pa.array(range(len(ids)), pa.int64()), "comm_id": ids})


def test_runs_load_judge_and_replace(spark, zone):
    root = zone[0]
    assert outcomes(spark, zone) == {}
    put(f"{root}/raw/norte/dt=1/a.parquet", pa.table({"comm_id": list("abcde"), "n": range(5)}), 1_000)
    put(f"{root}/raw/norte/dt=1/b.parquet", messages(["x"]), 1_000)
    put(f"{root}/raw/norte/dt=2/b.parquet", "no parquet", 1_000)
    put(f"{root}/raw/norte/dt=2/_SUCCESS", "", 1_000)
    put(f"{root}/raw/recibos/r.csv", f"{HEADER}\n1;2;2026-10-01;Enviado;0.5;EUR;a,b\n", 1_000)
    put(f"{root}/raw/recibos/s.csv", f"{HEADER}\n1;2\n", 1_000)
    stays = {"norte/dt=1/a.parquet": ("loaded", None, 5), "recibos/r.csv": ("loaded", None, 1),
             "recibos/s.csv": ("no_destination", "schema_mismatch", 0)}
    assert outcomes(spark, zone) == stays | {"norte/dt=1/b.parquet": ("moved", "schema_mismatch", 0),
                                             "norte/dt=2/b.parquet": ("moved", "not_parquet", 0)}
    assert sorted(os.listdir(f"{root}/bad/norte")) == ["dt=1", "dt=2"]
    assert outcomes(spark, zone) == stays

    # The file is written again under its name, with other rows.
    put(f"{root}/raw/norte/dt=1/a.parquet", pa.table({"comm_id": ["new"], "n": [9]}), 2_000)
    put(f"{root}/raw/norte/dt=2/c.parquet", pa.table({"comm_id": ["c"], "n": [1]}), 1_500)
    assert outcomes(spark, zone) == stays | {"norte/dt=1/a.parquet": ("loaded", None, 1), "norte/dt=2/c.parquet": ("loaded", None, 1)}
    rows = loaded_rows(spark, trusted_table(f"{root}/home", 1)).collect()
    assert sorted((r.entity, r.comm_id, r.n) for r in rows) == [("norte", "c", 1), ("norte", "new", 9)]
    runs = spark.read.parquet(f"{root}/home/runs").where("entity = 'norte'").orderBy("recorded_at").collect()
    assert sum(r.operation_metrics["numOutputRows"] for r in runs) == 7
    assert sum(r.operation_metrics["numDeletedRows"] for r in runs) == 5
    errors = [r.errors["DataProcessing"] for r in spark.read.parquet(f"{root}/home/runs").collect()]
    assert any("They are not Parquet files" in e for e in errors)


def test_error_folder_inside_the_landing_folder_is_refused(spark, zone):
    from pyspark.sql import functions as F

    root, flows, fields = zone
    inside = flows.withColumn("error_path", F.concat(F.lit("file://"), F.regexp_replace("raw_path", "/$", ""), F.lit("/bad")))
    with pytest.raises(ValueError, match="landing folder"):
        process_zone(spark, inside, fields, f"{root}/home")
