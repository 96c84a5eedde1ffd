"""Validate, quarantine and load a landing folder of real files in one call.

The folder is listed, every file is judged by its own bytes, the verdicts are written, rejected
files are moved to an error folder and the rows of the accepted ones are returned. Accepted files
stay where they are, so a second run finds only those: it moves nothing and returns the same rows.
A run that was cut short is finished by the next one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from landgate.functions.csv_fields import typed_receipt_columns
from landgate.functions.paths import is_hidden, strip_prefix
from landgate.operators import manifest as mf
from landgate.operators import quarantine as q
from landgate.operators import schema as sc
from landgate.operators import validation as va
from landgate.session import keep_keys, materialize, work_dir
from landgate.sources.footers import file_fields, probe_parquet_files, schema_rows
from landgate.sources.locations import qualified
from landgate.sources.scans import parse_csv_files, scan_parquet
from landgate.sources.storage import list_files


@dataclass
class LoadedFolder:
    """``rows`` of the accepted files, a verdict for every file, and a move for every rejected one."""

    rows: DataFrame
    verdicts: DataFrame
    moves: DataFrame


def landed(spark: SparkSession, folder: str) -> DataFrame:
    """Files of a folder, markers left out; a file's id is the hash of its path."""
    files = mf.select_files(list_files(spark, [folder]))
    return files.select(F.xxhash64("path").alias("file_id"), F.lit(0).cast("long").alias("flow_id"), "path",
                        F.col("path").alias("location"), strip_prefix(F.col("path"), F.col("root")).alias("rel_path"))


def keep_apart(spark: SparkSession, folder: str, error_folder: str) -> None:
    """Refuse an error folder inside the landing folder."""
    if qualified(spark, error_folder).startswith(qualified(spark, folder)):
        raise ValueError("the error folder lies in the landing folder, where the next run would judge its files again")


def judge_parquet(files: DataFrame, contract_fields: DataFrame) -> DataFrame:
    """A verdict for every file from its name, its footer and its first rows.

    ``files`` holds ``file_id, flow_id, path, location, contract_id``; the schema must be that of the contract.
    """
    probe = materialize(probe_parquet_files(files))
    readable = files.select("file_id", "contract_id").join(probe.where("readable").select("file_id"), "file_id")
    diffs = sc.nested_schema_diff(file_fields(probe), readable, contract_fields)
    verdicts = va.validate_parquet(files.select("file_id", "flow_id", "path"), readable, diffs)
    # A footer that reads over data that does not is damage, not another format.
    damaged = (F.col("reason") == "not_parquet") & (F.col("found") == "unreadable")
    return verdicts.join(probe.select("file_id", F.col("reason").alias("found")), "file_id").withColumns({
        "message": F.when(damaged, va.PARQUET_MESSAGES["unreadable"]).otherwise(F.col("message")),
        "reason": F.when(damaged, "unreadable").otherwise(F.col("reason"))}).drop("found")


def judge_csv(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A verdict for every file from its name and all of its records, and the records themselves.

    ``files`` holds ``file_id, flow_id, path, location, sep``.
    """
    named = files.where(F.col("path").endswith(".csv") & ~is_hidden(F.col("path")))
    records = materialize(parse_csv_files(named))
    return va.validate_csv(files.select("file_id", "flow_id", "path"), va.csv_structure(records)), records


def load_parquet_folder(spark: SparkSession, folder: str, ddl: str, error_folder: str) -> LoadedFolder:
    """Load the Parquet files of ``folder`` whose schema is that of ``ddl``; move the others."""
    keep_apart(spark, folder, error_folder)
    files = materialize(landed(spark, folder).withColumn("contract_id", F.lit(0).cast("long")))
    fields = schema_rows(to_arrow_schema(spark.createDataFrame([], ddl).schema))
    contract = spark.createDataFrame([(0, path, data_type) for path, data_type in fields],
                                     "contract_id long, path array<string>, data_type string")
    verdicts, moves = _settle(files, judge_parquet(files, contract), error_folder)
    accepted = files.join(verdicts.where("valid"), "file_id", "left_semi")
    return LoadedFolder(scan_parquet(spark, accepted, ddl), verdicts, moves)


def load_csv_folder(spark: SparkSession, folder: str, error_folder: str, sep: str = ",") -> LoadedFolder:
    """Load the receipt files of ``folder`` in which every record is well formed; move the others."""
    keep_apart(spark, folder, error_folder)
    files = materialize(landed(spark, folder).withColumn("sep", F.lit(sep)))
    verdicts, records = judge_csv(files)
    verdicts, moves = _settle(files, verdicts, error_folder)
    rows = keep_keys(records.where("is_record"), verdicts.where("valid").select("file_id"), "file_id")
    return LoadedFolder(rows.select("file_id", "line_no", *typed_receipt_columns()), verdicts, moves)


def _settle(files: DataFrame, verdicts: DataFrame, error_folder: str) -> tuple[DataFrame, DataFrame]:
    """Write the verdicts, then move the rejected files; both tables as written."""
    spark, out = files.sparkSession, work_dir(files.sparkSession, "folder")
    verdicts.select("file_id", "path", "valid", "reason", "message").write.parquet(f"{out}/verdicts")
    verdicts = spark.read.parquet(f"{out}/verdicts")
    rejected = files.join(verdicts.where("not valid").select("file_id"), "file_id")
    moves = q.plan_moves(rejected.withColumn("error_path", F.lit(error_folder)))
    q.quarantine_files(moves).write.parquet(f"{out}/moves")
    return verdicts, spark.read.parquet(f"{out}/moves")
