"""Whole flows: validate landed files, quarantine rejects, load accepted rows, record the run.

A flow's files come from the landing listing; its verdicts from the footer
schemas (Parquet) or every record (CSV); its rows from the accepted files only.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landgate.functions.csv_fields import typed_receipt_columns
from landgate.operators import manifest as mf
from landgate.operators import messages as m
from landgate.operators import quarantine as q
from landgate.operators import validation as va
from landgate.plans.landing import DEFAULT_AS_OF, LandingZone
from landgate.plans.pipeline import (
    NO_ERRORS, RunRecord, StageError, append_run_records, batch_pipeline, derive_columns,
)
from landgate.session import keep_keys, materialize, work_dir
from landgate.sources.sinks import write_parquet

DEFAULT_LOAD_TIME = dt.datetime(2027, 1, 1, 0, 0, 0)


def contract_columns(lz: LandingZone, contract_id: int) -> list[str]:
    """Top-level field names of a contract in declared order (a schema, so a few rows)."""
    rows = (lz.t.contract_fields.where((F.col("contract_id") == contract_id) & (F.size("path") == 1))
            .select(F.col("path")[0].alias("name"), "ordinal").distinct().orderBy("ordinal").collect())
    return [r["name"] for r in rows]


def flow_row(lz: LandingZone, entity: str):
    """The configuration row of one flow, by entity name."""
    rows = lz.flows.where(F.col("entity") == entity).limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"unknown flow {entity!r}")
    return rows[0]


def flow_files(lz: LandingZone, flow_id: int, as_of=None) -> DataFrame:
    """Selected files of one flow, limited to its recency window when ``as_of`` is given."""
    selected = lz.selected().where(F.col("flow_id") == flow_id)
    return mf.recent_files(selected, lz.flows, as_of).drop("cutoff_date") if as_of is not None else selected


def accepted_parquet_rows(lz: LandingZone, verdicts: DataFrame, columns: list[str]) -> DataFrame:
    """Stored rows of files with a valid verdict: ``file_id`` then the contract columns.

    The verdicts are computed once; the accepted file ids then filter the
    stored rows where they are read.
    """
    ok = materialize(verdicts.where("valid").select("file_id"))
    rows = keep_keys(lz.t.communications, ok, "file_id")
    present = set(lz.t.communications.columns)
    return rows.select("file_id", *[F.col(c) if c in present else F.lit(None).alias(c) for c in columns])


def accepted_csv_rows(lz: LandingZone, verdicts: DataFrame) -> DataFrame:
    """Typed receipt records of CSV files with a valid verdict."""
    ok = verdicts.where("valid").select("file_id", "flow_id")
    records = lz.csv_records(ok).where("is_record")
    return records.select("file_id", "line_no", *typed_receipt_columns())


def read_accepted_parquet(spark: SparkSession, tables_dir: str, entity: str = "comunicaciones_norte") -> DataFrame:
    """Rows of a Parquet flow's accepted files under its declared contract."""
    lz = LandingZone(spark, tables_dir)
    flow = flow_row(lz, entity)
    verdicts = lz.parquet_verdicts(flow_files(lz, flow["flow_id"]))
    return accepted_parquet_rows(lz, verdicts, contract_columns(lz, flow["contract_id"]))


def read_accepted_nested(spark: SparkSession, tables_dir: str, entity: str = "comunicaciones_v2_norte") -> DataFrame:
    """Rows of a version-2 flow's accepted files, nested recipient and tags included."""
    return read_accepted_parquet(spark, tables_dir, entity)


def read_accepted_csv(spark: SparkSession, tables_dir: str, entity: str = "recibos_norte") -> DataFrame:
    """Typed receipt records of a CSV flow's accepted files."""
    lz = LandingZone(spark, tables_dir)
    flow = flow_row(lz, entity)
    return accepted_csv_rows(lz, lz.csv_verdicts(flow_files(lz, flow["flow_id"])))


def state_counts_accepted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages, rows and users by canonical state over accepted files of contract-1 flows."""
    lz = LandingZone(spark, tables_dir)
    verdicts = lz.parquet_verdicts().where("valid").select("file_id", "flow_id")
    contract1 = lz.flows.where(F.col("contract_id") == 1).select("flow_id")
    ok = materialize(verdicts.join(contract1, "flow_id", "left_semi").select("file_id"))
    rows = m.cleaned_core(keep_keys(lz.t.communications, ok, "file_id"))
    return rows.groupBy("estado").agg(
        F.count("*").alias("n_rows"), F.count_distinct("comm_id").alias("n_messages"),
        F.count_distinct("user_id").alias("n_users"))


def receipt_costs_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact sending cost per currency and day over accepted CSV receipts of every flow."""
    lz = LandingZone(spark, tables_dir)
    ok = lz.csv_verdicts().where("valid").select("file_id", "flow_id")
    records = lz.csv_records(ok).where("is_record")
    f = F.col("fields")
    rows = records.select(f[0].alias("comm_id"), F.try_to_date(f[2], "yyyy-MM-dd").alias("fecha"),
                          f[4].try_cast("decimal(18,4)").alias("cost"), f[5].alias("currency"))
    return rows.groupBy("currency", "fecha").agg(
        F.count("*").alias("n_receipts"), F.count_distinct("comm_id").alias("n_messages"),
        F.sum("cost").cast("decimal(18,4)").alias("total_cost"))


def table_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows each flow's trusted table holds after a full load (all files accepted so far)."""
    lz = LandingZone(spark, tables_dir)
    selected = lz.selected()
    pv = materialize(lz.parquet_verdicts(selected).where("valid").select("file_id", "flow_id"))
    per_file = lz.t.communications.groupBy("file_id").agg(F.count("*").alias("n"))
    parquet_rows = per_file.join(pv, "file_id").groupBy("flow_id").agg(F.sum("n").alias("n"))
    cv = lz.csv_verdicts(selected).where("valid").select("file_id", "flow_id")
    csv_rows = lz.csv_records(cv).where("is_record").join(cv, "file_id").groupBy("flow_id").agg(F.count("*").alias("n"))
    counts = parquet_rows.unionByName(csv_rows).groupBy("flow_id").agg(F.sum("n").alias("n"))
    return (lz.flows.select("flow_id", "entity").join(counts, "flow_id", "left")
            .select("entity", F.coalesce("n", F.lit(0)).cast("long").alias("num_rows")))


def derive_load_columns(spark: SparkSession, tables_dir: str, descripcion: str = "Holis",
                        load_time=DEFAULT_LOAD_TIME, drop: tuple[str, ...] = ()) -> DataFrame:
    """Every message row with the load columns a transform stage adds."""
    lz = LandingZone(spark, tables_dir)
    return derive_columns(descripcion, load_time, drop)(lz.t.communications)


def _storage_locator(storage_root: str | None) -> Callable[[Column], Column] | None:
    """Map ``scheme://bucket/key`` URIs to ``<storage_root>/bucket/key`` (None: URIs as they are)."""
    if storage_root is None:
        return None
    root = storage_root.rstrip("/")
    return lambda c: F.regexp_replace(c, r"^[A-Za-z][A-Za-z0-9+.-]*://", root + "/")


def quarantine_rejected(lz: LandingZone, verdicts: DataFrame, out_path: str,
                        storage_root: str | None = None, move: bool = True) -> DataFrame:
    """Plan and (when storage is attached) carry out moves of rejected files.

    The moves table is written to ``out_path`` and read back, so every move
    happens exactly once per call. Without storage the plan is recorded with
    status ``planned``.
    """
    manifest = lz.manifest().select("file_id", "rel_path")
    errors = lz.flows.select("flow_id", "error_path")
    rejected = (verdicts.where(~F.col("valid")).select("file_id", "flow_id", "path")
                .join(manifest, "file_id").join(errors, "flow_id"))
    if move and storage_root is not None:
        # An object holds its latest generation only; a rejected older one must not move it.
        current = lz.t.landed_files.groupBy("uri").agg(
            F.max_by("file_id", F.struct("generation", "updated_at", "file_id")).alias("file_id"))
        rejected = rejected.join(current.select("file_id"), "file_id", "left_semi")
    moves = q.plan_moves(rejected)
    if move and storage_root is not None:
        out = q.quarantine_files(moves, _storage_locator(storage_root))
    else:
        out = moves.select("*", F.when(F.col("destination").isNull(), F.lit("no_destination"))
                           .otherwise(F.lit("planned")).alias("status"), F.lit(None).cast("string").alias("detail"))
    out.write.mode("overwrite").parquet(out_path)
    return lz.t.spark.read.parquet(out_path)


def _summary_text(lz: LandingZone, verdicts: DataFrame, entity: str) -> str:
    rejected = verdicts.where(~F.col("valid")).withColumn("entity", F.lit(entity))
    rows = va.summary_text(va.validation_summary(rejected)).collect()
    return rows[0]["data_error"] if rows else NO_ERRORS


def ingest_flow(spark: SparkSession, tables_dir: str, entity: str, as_of=DEFAULT_AS_OF,
                load_time=DEFAULT_LOAD_TIME, descripcion: str = "Holis", out_dir: str | None = None,
                storage_root: str | None = None) -> tuple[RunRecord, str]:
    """Run one flow end to end; returns its run record, failed or not, and the trusted table's folder.

    Steps: list the flow's landed files and keep the recent ones; validate
    them; materialise the verdicts; quarantine the rejects; load accepted rows
    with the load columns; overwrite the trusted table; append the run record.
    """
    lz = LandingZone(spark, tables_dir)
    out_dir = out_dir or work_dir(spark, "flow")
    trusted = f"{out_dir}/trusted/{entity}"
    state: dict = {}

    def extract() -> DataFrame:
        flow = flow_row(lz, entity)
        files = flow_files(lz, flow["flow_id"], as_of)
        if flow["source_format"] == "csv":
            verdicts = lz.csv_verdicts(files)
        elif flow["source_format"] == "parquet":
            verdicts = lz.parquet_verdicts(files)
        else:
            raise ValueError(f"unknown source format {flow['source_format']!r}")
        verdict_path = f"{out_dir}/verdicts/{entity}"
        verdicts.write.mode("overwrite").parquet(verdict_path)
        verdicts = spark.read.parquet(verdict_path)
        quarantine_rejected(lz, verdicts, f"{out_dir}/moves/{entity}", storage_root)
        state["data_error"] = _summary_text(lz, verdicts, entity)
        if flow["source_format"] == "csv":
            return accepted_csv_rows(lz, verdicts)
        return accepted_parquet_rows(lz, verdicts, contract_columns(lz, flow["contract_id"]))

    def load(df: DataFrame) -> dict:
        n = write_parquet(df, trusted, "overwrite")
        return {"numOutputRows": n, "data_error": state.get("data_error", NO_ERRORS)}

    record = batch_pipeline(entity, extract, [derive_columns(descripcion, load_time)], load)
    append_run_records(spark, f"{out_dir}/runs", [record])
    return record, trusted


def _loaded(spark: SparkSession, record: RunRecord, table: str) -> DataFrame:
    """The table a run has written; a failed run raises the error of its record."""
    if record.execution_error != NO_ERRORS:
        raise RuntimeError(record.execution_error)
    return spark.read.parquet(table)


def ingest_parquet_flow(spark: SparkSession, tables_dir: str, entity: str = "comunicaciones_norte",
                        as_of=DEFAULT_AS_OF, load_time=DEFAULT_LOAD_TIME, descripcion: str = "Holis",
                        out_dir: str | None = None) -> DataFrame:
    """Batch flow of one Parquet entity; returns the trusted table after the run."""
    return _loaded(spark, *ingest_flow(spark, tables_dir, entity, as_of, load_time, descripcion, out_dir))


def ingest_csv_flow(spark: SparkSession, tables_dir: str, entity: str = "recibos_oeste",
                    as_of=DEFAULT_AS_OF, load_time=DEFAULT_LOAD_TIME, descripcion: str = "Holis",
                    out_dir: str | None = None) -> DataFrame:
    """Batch flow of one CSV entity; returns the trusted table after the run."""
    return _loaded(spark, *ingest_flow(spark, tables_dir, entity, as_of, load_time, descripcion, out_dir))


def run_all_flows(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, load_time=DEFAULT_LOAD_TIME,
                  out_dir: str | None = None) -> DataFrame:
    """Run every flow in turn; a failing flow is recorded and the others still run.

    Returns one run record per flow (counters and errors, no clock values).
    """
    lz = LandingZone(spark, tables_dir)
    out_dir = out_dir or work_dir(spark, "all-flows")
    entities = [r["entity"] for r in lz.flows.select("entity", "flow_id").orderBy("flow_id").collect()]
    records = []
    for entity in entities:
        try:
            record, _ = ingest_flow(spark, tables_dir, entity, as_of, load_time, out_dir=out_dir)
        except Exception as exc:
            record = RunRecord(entity=entity, execution_error=StageError("Pipeline", str(exc), exc).as_json())
        records.append(record)
    rows = [(r.entity, int(r.batch_id), int(r.operation_metrics.get("numOutputRows", 0)), r.data_error,
             r.execution_error) for r in records]
    return spark.createDataFrame(
        rows, "entity string, batch_id long, num_output_rows long, data_error string, execution_error string")


def read_accepted(spark: SparkSession, tables_dir: str, contract_id: int = 1) -> DataFrame:
    """Rows of every accepted file of the Parquet flows with one contract, under that contract."""
    lz = LandingZone(spark, tables_dir)
    flows = lz.flows.where((F.col("source_format") == "parquet") & (F.col("contract_id") == contract_id))
    files = lz.selected().join(flows.select("flow_id"), "flow_id", "left_semi")
    return accepted_parquet_rows(lz, lz.parquet_verdicts(files), contract_columns(lz, contract_id))


def batch_pipeline_job(spark: SparkSession, tables_dir: str, descripcion: str = "Holis", load_time=DEFAULT_LOAD_TIME,
                       out_dir: str | None = None) -> DataFrame:
    """Extract the stored message rows, apply two transforms in order, load them as Parquet.

    The first transform adds the description, the second the load time and
    drops the nested columns; the run record is appended beside the table.
    Returns the loaded table.
    """
    t = LandingZone(spark, tables_dir).t
    out_dir = out_dir or work_dir(spark, "pipeline")
    table = f"{out_dir}/trusted"

    def add_description(df: DataFrame) -> DataFrame:
        return df.withColumn("descripcion", F.lit(descripcion))

    def add_load_time(df: DataFrame) -> DataFrame:
        return derive_columns(descripcion, load_time, drop=("recipient", "tags"))(df.drop("descripcion"))

    record = batch_pipeline("communications", lambda: t.communications, [add_description, add_load_time],
                            lambda df: {"numOutputRows": write_parquet(df, table, "overwrite")})
    append_run_records(spark, f"{out_dir}/runs", [record])
    return _loaded(spark, record, table)
