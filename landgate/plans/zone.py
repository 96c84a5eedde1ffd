"""Intake of a whole landing zone from its real files, all flows at once.

One run lists every flow's landing folder, judges the files it has not loaded yet by their own names and bytes, loads the
rows of the accepted ones into the trusted tables and moves the rejected ones to their flow's error folder. What has been
loaded is read from the trusted tables themselves, which keep an entry for every file, so a run that was cut short is
finished by the next one, and a run without new files changes nothing. A file written again under its old name
replaces its earlier rows.

Under the home folder:

* ``trusted/<contract id>``  - rows of all flows with that contract, see ``landgate.sources.file_tables``
* ``verdicts``, ``moves``    - of each run, by run name: a verdict for every file judged, a move for every file rejected
* ``summary``                - rejected files of each run by flow and report message
* ``runs``                   - one run record per flow and run
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landgate.functions.csv_fields import separator, typed_receipt_columns
from landgate.functions.paths import strip_prefix
from landgate.operators import manifest as mf
from landgate.operators import quarantine as q
from landgate.operators import validation as va
from landgate.plans.folders import judge_csv, judge_parquet, keep_apart
from landgate.plans.pipeline import NO_ERRORS, RUN_RECORD_SCHEMA
from landgate.session import materialize
from landgate.sources.file_tables import load_files, loaded_files
from landgate.sources.locations import exists
from landgate.sources.scans import contract_ddl, scan_parquet
from landgate.sources.storage import list_files


def trusted_table(home: str, contract_id: int) -> str:
    """Folder of the table that holds the flows with one contract."""
    return f"{home}/trusted/{contract_id}"


def contract_schema(contract_fields: DataFrame, contract_id: int) -> str:
    """DDL of a contract's top-level fields."""
    rows = contract_fields.where((F.col("contract_id") == contract_id) & (F.size("path") == 1))
    rows = rows.select("ordinal", F.col("path")[0].alias("name"), "data_type").distinct().orderBy("ordinal").collect()
    return contract_ddl([(r["name"], r["data_type"]) for r in rows])


def landed_now(spark: SparkSession, flows: DataFrame) -> DataFrame:
    """Every data file in the landing folders, with its flow; its id is the hash of its path."""
    roots = [r["raw_path"] for r in flows.select("raw_path").distinct().collect()]
    files = mf.select_files(list_files(spark, roots, fan_out_levels=2))
    flows = flows.select("flow_id", "entity", "source_format", "contract_id", "error_path",
                         separator(F.col("read_options")).alias("sep"), F.regexp_replace("raw_path", "/+$", "").alias("root"))
    return files.join(F.broadcast(flows), "root").select(
        F.xxhash64("path").alias("file_id"), "flow_id", "entity", "source_format", "contract_id", "error_path", "sep", "path",
        F.col("path").alias("location"), strip_prefix(F.col("path"), F.col("root")).alias("rel_path"), "modified_at")


def process_zone(spark: SparkSession, flows: DataFrame, contract_fields: DataFrame, home: str,
                 now: dt.datetime | None = None) -> DataFrame:
    """Run the intake once; returns what became of every file that lay in a landing folder when it began.

    ``flows`` and ``contract_fields`` are the landing zone's configuration tables. One row per file: ``file_id, path, entity,
    outcome, reason, n_rows``. ``outcome`` is ``loaded``, or for a rejected file the status of its move.
    """
    for flow in flows.where("error_path is not null").select("raw_path", "error_path").collect():
        keep_apart(spark, flow["raw_path"], flow["error_path"])
    now = now or dt.datetime.now(dt.timezone.utc)
    run = now.strftime("%Y%m%dT%H%M%S%f")
    contracts = flows.select("contract_id", "source_format").distinct().orderBy("contract_id").collect()
    files = materialize(landed_now(spark, flows))
    fresh = files
    known = _known(spark, home, contracts)
    if known is not None:
        same = known.select(F.col("uri").alias("path"), F.col("updated_at").alias("modified_at"))
        fresh = materialize(files.join(same, ["path", "modified_at"], "left_anti"))

    parquet = judge_parquet(fresh.where("source_format = 'parquet'"), contract_fields).drop("n_diffs")
    csv, records = judge_csv(fresh.where("source_format = 'csv'"))
    parquet.unionByName(csv.drop("n_malformed")).write.parquet(f"{home}/verdicts/{run}")
    verdicts = spark.read.parquet(f"{home}/verdicts/{run}")
    judged = fresh.join(verdicts.select("file_id", "valid", "reason", "message"), "file_id")

    # Accepted rows first: a file that is neither loaded nor moved is judged again by the next run.
    accepted = judged.where("valid")
    loads = []
    for contract in contracts:
        chosen = accepted.where((F.col("contract_id") == contract["contract_id"]) & (F.col("source_format") == contract["source_format"]))
        if contract["source_format"] == "csv":
            rows = records.where("is_record").select("file_id", "line_no", *typed_receipt_columns())
        else:
            rows = scan_parquet(spark, chosen, contract_schema(contract_fields, contract["contract_id"]))
        entries = chosen.select("entity", "file_id", F.col("path").alias("uri"), F.lit(0).cast("long").alias("generation"),
                                F.col("modified_at").alias("updated_at"))
        loads.append(load_files(entries, rows, trusted_table(home, contract["contract_id"])))
    q.quarantine_files(q.plan_moves(judged.where("not valid"))).write.parquet(f"{home}/moves/{run}")
    moves = spark.read.parquet(f"{home}/moves/{run}")

    _report(flows, judged.where("not valid"), reduce(DataFrame.unionByName, loads), home, now)
    counts = _known(spark, home, contracts)
    ends = files.join(judged.select("file_id", "valid", "reason"), "file_id", "left").join(
        moves.select("file_id", "status"), "file_id", "left")
    if counts is not None:
        ends = ends.join(counts.select("file_id", "n_rows"), "file_id", "left")
    loaded = F.coalesce("valid", F.lit(True))
    return ends.select("file_id", "path", "entity", F.when(loaded, "loaded").otherwise(F.col("status")).alias("outcome"), "reason",
                       F.when(loaded, F.col("n_rows") if counts is not None else None).otherwise(0).cast("long").alias("n_rows"))


def _known(spark: SparkSession, home: str, contracts: list) -> DataFrame | None:
    """The files in all trusted tables; None before the first load."""
    tables = [trusted_table(home, c["contract_id"]) for c in contracts]
    parts = [loaded_files(spark, t) for t in tables if exists(spark, t)]
    return reduce(DataFrame.unionByName, parts) if parts else None


def _report(flows: DataFrame, rejected: DataFrame, loads: DataFrame, home: str, now: dt.datetime) -> None:
    """Append the run's validation summary and one run record per flow."""
    spark = flows.sparkSession
    summary = materialize(va.validation_summary(rejected))
    summary.withColumn("recorded_at", F.lit(now)).write.mode("append").parquet(f"{home}/summary")
    records = flows.select("entity").join(loads, "entity", "left").join(va.summary_text(summary), "entity", "left")
    count = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("long")
    records = records.select(
        "entity", F.lit(0).cast("long").alias("batch_id"), F.lit(0.0).alias("duration"),
        F.lit(f"{now:%Y-%m-%d %H:%M:%S}").alias("recorded_at"),
        F.create_map(F.lit("numOutputRows"), count("rows_written"), F.lit("numDeletedRows"), count("rows_deleted")).alias("operation_metrics"),
        F.create_map(F.lit("DataProcessing"), F.coalesce("data_error", F.lit(NO_ERRORS)),
                     F.lit("PipelineExecution"), F.lit(NO_ERRORS)).alias("errors"))
    spark.createDataFrame([], RUN_RECORD_SCHEMA).unionByName(records).coalesce(1).write.mode("append").parquet(f"{home}/runs")
