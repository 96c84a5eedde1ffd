"""The number of Spark jobs a check runs does not grow with the number of files."""

from __future__ import annotations

import datetime as dt
import uuid

import pyarrow as pa
import pyarrow.parquet as pq

from landgate.plans import landing


def jobs_run(spark, action) -> int:
    group = f"count-{uuid.uuid4().hex}"
    sc = spark.sparkContext
    sc.setJobGroup(group, "job count")
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(group))


def landing_tables(spark, folder, n_files):
    """Made-up landing tables: one Parquet flow, ``n_files`` files, every tenth one retyped."""
    t = dt.datetime(2026, 12, 30, 8, 0)
    spark.createDataFrame([(1, "f", "parquet", 1, "gs://b/f/", "gs://t/f", "gs://e/f/", "batch", 5.0, None)],
                          "flow_id long, entity string, source_format string, contract_id long, raw_path string, "
                          "trusted_path string, error_path string, trigger string, days_back double, "
                          "read_options map<string,string>").write.parquet(f"{folder}/flows.parquet")
    spark.createDataFrame([(1, 0, ["comm_id"], "string", False), (1, 1, ["user_id"], "string", True)],
                          "contract_id long, ordinal int, path array<string>, data_type string, nullable boolean"
                          ).write.parquet(f"{folder}/contract_fields.parquet")
    spark.createDataFrame([(i, 1, f"gs://b/f/dt=1/p{i}.parquet", 10, t, i, t, None) for i in range(n_files)],
                          "file_id long, flow_id long, uri string, size_bytes long, updated_at timestamp, "
                          "generation long, listed_at timestamp, content_type string"
                          ).write.parquet(f"{folder}/landed_files.parquet")
    spark.createDataFrame([(i, 0, ["comm_id"], "string", False) for i in range(n_files)]
                          + [(i, 1, ["user_id"], "bigint" if i % 10 == 0 else "string", True) for i in range(n_files)],
                          "file_id long, ordinal int, path array<string>, data_type string, nullable boolean"
                          ).write.parquet(f"{folder}/file_columns.parquet")


def test_validation_jobs_do_not_grow_with_files(spark, tmp_path):
    counts = {}
    for n in (10, 1000):
        folder = str(tmp_path / f"t{n}")
        landing_tables(spark, folder, n)
        verdicts = landing.validate_parquet(spark, folder)
        counts[n] = jobs_run(spark, lambda: verdicts.write.format("noop").mode("overwrite").save())
        assert verdicts.where("reason = 'schema_mismatch'").count() == n // 10
    assert counts[1000] <= counts[10] + 2, counts
