"""The file manifest and the file filters that run before any file is opened.

A manifest has one row per listed object (``file_id``); it is built from a
storage listing, which may return the same object more than once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landgate.functions.paths import is_marker, last_segment, strip_prefix
from landgate.functions.times import as_date, utc_date

MANIFEST_COLUMNS = ["file_id", "flow_id", "path", "rel_path", "size", "modified_at"]


def distinct_listing(landed_files: DataFrame) -> DataFrame:
    """One listing row per object; repeated listing rows of an object are copies."""
    return landed_files.dropDuplicates(["file_id"])


def file_manifest(landed_files: DataFrame, flows: DataFrame) -> DataFrame:
    """Every listed object once, with its path relative to its flow's landing folder."""
    roots = flows.select("flow_id", F.col("raw_path").alias("_root"))
    files = distinct_listing(landed_files).join(roots, "flow_id", "left")
    return files.select(
        "file_id", "flow_id", F.col("uri").alias("path"),
        strip_prefix(F.col("uri"), F.col("_root")).alias("rel_path"),
        F.col("size_bytes").alias("size"), F.col("updated_at").alias("modified_at"),
    )


def select_files(manifest: DataFrame, predicate: Column | Callable[[DataFrame], Column] | None = None) -> DataFrame:
    """Manifest rows the predicate accepts, never success markers or directory placeholders."""
    out = manifest.where(~is_marker(F.col("path")))
    if predicate is not None:
        out = out.where(predicate(out) if callable(predicate) else predicate)
    return out


def recent_files(selected: DataFrame, flows: DataFrame, as_of) -> DataFrame:
    """Files modified on or after the calendar day ``floor(days_back)`` days before ``as_of``.

    Calendar dates in UTC are compared, so the whole boundary day is kept;
    files dated after ``as_of`` are kept too.
    """
    windows = flows.select("flow_id", "days_back")
    out = selected.join(windows, "flow_id")
    cutoff = F.date_sub(as_date(as_of), F.floor(F.col("days_back")).cast("int"))
    return (out.withColumn("cutoff_date", cutoff)
            .where(utc_date(F.col("modified_at")) >= F.col("cutoff_date"))
            .drop("days_back"))


def check_extension(selected: DataFrame, flows: DataFrame) -> DataFrame:
    """Pass or ``wrong_extension`` from the name and the flow's format (case-sensitive)."""
    formats = flows.select("flow_id", "source_format")
    out = selected.join(formats, "flow_id")
    ok = (((F.col("source_format") == "parquet") & F.col("path").endswith(".parquet"))
          | ((F.col("source_format") == "csv") & F.col("path").endswith(".csv")))
    message = F.when(F.col("source_format") == "parquet", F.lit("They are not Parquet files")) \
        .otherwise(F.lit("They are not CSV files"))
    return out.select(
        "file_id", "flow_id", "path", ok.alias("ok"),
        F.when(~ok, F.lit("wrong_extension")).alias("reason"),
        F.when(~ok, message).alias("message"),
    )


def relanded_files(landed_files: DataFrame) -> DataFrame:
    """Objects written more than once under the same uri, with the current generation."""
    files = distinct_listing(landed_files)
    current = F.struct("generation", "updated_at", "file_id")
    return (
        files.groupBy("uri")
        .agg(
            F.count("*").alias("n_generations"),
            F.max_by("file_id", current).alias("current_file_id"),
            F.min("updated_at").alias("first_seen"),
            F.max("updated_at").alias("last_modified"),
            F.sort_array(F.collect_list("file_id")).alias("file_ids"),
        )
        .where(F.col("n_generations") >= 2)
    )


def listing_duplicates(landed_files: DataFrame) -> DataFrame:
    """Objects the listing returned more than once; ``identical`` when all copies agree."""
    row = F.struct(*[F.col(c) for c in landed_files.columns])
    return (
        landed_files.groupBy("file_id")
        .agg(F.count("*").alias("n_rows"), F.min(row).alias("_lo"), F.max(row).alias("_hi"))
        .where(F.col("n_rows") > 1)
        .select("file_id", "n_rows", F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical"))
    )


def landing_volume_daily(landed_files: DataFrame, flows: DataFrame) -> DataFrame:
    """Objects, data files, markers and bytes per flow and UTC landing day."""
    entities = flows.select("flow_id", "entity")
    files = distinct_listing(landed_files).join(entities, "flow_id")
    marker = is_marker(F.col("uri"))
    return (
        files.groupBy("entity", utc_date(F.col("updated_at")).alias("day"))
        .agg(
            F.count("*").alias("n_objects"),
            F.count_if(~marker).alias("n_data_files"),
            F.count_if(marker).alias("n_markers"),
            F.count_if(~marker & (F.col("size_bytes") == 0)).alias("zero_byte_files"),
            F.sum("size_bytes").alias("total_bytes"),
        )
    )


__all__ = [
    "MANIFEST_COLUMNS", "distinct_listing", "file_manifest", "select_files", "recent_files",
    "check_extension", "relanded_files", "listing_duplicates", "landing_volume_daily", "last_segment",
]
