"""Incremental ingestion of landed files into a file sink or a per-batch callback."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from landgate.plans.pipeline import RUN_RECORD_SCHEMA, RunRecord, apply_transforms
from landgate.session import task_count
from landgate.sources.sinks import write_parquet

# Spark lists the files of a micro-batch once more, with a task for each file up to this many.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def file_stream(spark: SparkSession, folder: str, ddl: str, glob: str = "*.parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files landing anywhere below ``folder``, read under the schema ``ddl``.

    Adds ``source_file``, the file each row came from. Subfolders are walked
    without partition inference, so landing-day folders add no columns.
    """
    reader = (spark.readStream.schema(ddl).option("recursiveFileLookup", "true")
              .option("pathGlobFilter", glob))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder).withColumn("source_file", F.col("_metadata.file_path"))


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str) -> int:
    """Start ``writer`` with a run-until-caught-up trigger, wait, return rows read.

    Spark keeps only the latest progress reports, so they are gathered while the run goes on. Until the run ends,
    the session lists thousands of landed files with no more tasks than can share the work.
    """
    spark = SparkSession.active()
    listing_tasks = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, task_count(spark))
    rows: dict[int, int] = {}
    ended = False
    try:
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        while not ended:
            ended = query.awaitTermination(0.25)
            for report in query.recentProgress:
                rows[report["batchId"]] = max(rows.get(report["batchId"], 0), report["numInputRows"] or 0)
    finally:
        spark.conf.set(LISTING_TASKS, listing_tasks)
    return sum(rows.values())


def ingest_files(stream: DataFrame, transforms: Sequence[Callable[[DataFrame], DataFrame]], sink: str,
                 checkpoint: str) -> int:
    """Run the transforms over new files and append the rows to the Parquet folder ``sink``.

    The file sink commits each micro-batch once, so restarts never double rows.
    The checkpoint must live outside ``sink``.
    """
    if checkpoint.rstrip("/").startswith(sink.rstrip("/") + "/"):
        raise ValueError("keep the checkpoint outside the output folder")
    out = apply_transforms(stream, transforms)
    return run_until_caught_up(out.writeStream.format("parquet").option("path", sink), checkpoint)


def ingest_per_batch(stream: DataFrame, transforms: Sequence[Callable[[DataFrame], DataFrame]], out_dir: str,
                     checkpoint: str, entity: str) -> int:
    """Deliver each micro-batch, after all transforms, to an idempotent callback.

    The callback overwrites ``<out_dir>/data/batch_id=N`` and writes that
    batch's run record to ``<out_dir>/runs/batch_id=N``; a retried batch
    replaces both instead of adding rows.
    """
    out = apply_transforms(stream, transforms)
    spark = stream.sparkSession

    def deliver(batch: DataFrame, batch_id: int) -> None:
        n = write_parquet(batch, f"{out_dir}/data/batch_id={batch_id}", "overwrite")
        if n > 0:
            record = RunRecord(entity, batch_id=batch_id, operation_metrics={"numOutputRows": n})
            (spark.createDataFrame([record.row()], RUN_RECORD_SCHEMA).drop("batch_id")
             .write.mode("overwrite").parquet(f"{out_dir}/runs/batch_id={batch_id}"))

    return run_until_caught_up(out.writeStream.foreachBatch(deliver), checkpoint)
