"""Keeping trusted tables right when files land again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landgate.functions.times import utc_date
from landgate.operators.manifest import distinct_listing
from landgate.plans.landing import LandingZone
from landgate.plans.pipeline import RunRecord, append_run_records
from landgate.session import MAX_BROADCAST_FILES, bounded_broadcast, materialize, work_dir
from landgate.sources.file_tables import load_files, loaded_rows

MESSAGE_COLUMNS = ["comm_id", "user_id", "fecha", "estado", "channel", "subject", "recipient", "tags"]


def reload_relanded_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load every Parquet flow month by month; a valid file replaces the rows of its earlier generations.

    All flows are loaded together. Returns their tables after the last landing; the rows written and deleted by each load
    are in the run records under ``<out_dir>/runs``.
    """
    lz = LandingZone(spark, tables_dir)
    out_dir = out_dir or work_dir(spark, "reloads")
    table = f"{out_dir}/trusted"
    names = (lz.t.contract_fields.where(F.size("path") == 1).groupBy("contract_id")
             .agg(F.collect_set(F.col("path")[0]).alias("declared")))
    flows = lz.flows.select("flow_id", "entity", "contract_id").join(names, "contract_id").drop("contract_id")
    files = (distinct_listing(lz.t.landed_files).join(lz.parquet_verdicts().where("valid").select("file_id"), "file_id")
             .join(flows, "flow_id"))
    files = materialize(files.select("entity", "file_id", "uri", "generation", "updated_at", "declared",
                                     F.trunc(utc_date(F.col("updated_at")), "month").alias("landing")))
    declared = bounded_broadcast(files.select("file_id", "declared"), MAX_BROADCAST_FILES)
    # Fields outside a flow's contract are null in its table.
    rows = lz.t.communications.join(declared, "file_id").select(
        "file_id", *[F.when(F.array_contains("declared", c), F.col(c)).alias(c) for c in MESSAGE_COLUMNS])
    months = sorted(r["landing"] for r in files.select("landing").distinct().collect())
    for number, month in enumerate(months):
        landed = files.where(F.col("landing") == month).drop("declared", "landing")
        done = load_files(landed, rows, table)
        append_run_records(spark, f"{out_dir}/runs", [
            RunRecord(r["entity"], number, recorded_at=f"{month} 00:00:00", operation_metrics={
                "numOutputRows": r["rows_written"], "numDeletedRows": r["rows_deleted"]}) for r in done.collect()])
    return loaded_rows(spark, table).select("entity", "file_id", *MESSAGE_COLUMNS)
