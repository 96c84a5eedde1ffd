"""Tables that know which landed file each of their rows came from.

A file that lands again under the same uri replaces the rows of its earlier generation instead of adding to them. The
newest generation wins in whatever order they are loaded, and loading a file twice changes nothing.

A table is partitioned by flow and by a hash of the uri. Each partition holds the rows of its files and, beside them,
one entry for every file: its uri, version and row count. A load reads the entries, finds the files that are
newer, and rewrites only the partitions these fall into. Spark writes them beside the table and swaps them in
when all tasks are done, so a load that fails leaves the table as it was, and rows and entries never disagree.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landgate.session import MAX_BROADCAST_FILES, bounded_broadcast, materialize
from landgate.sources.locations import exists

BUCKETS = 16
FILE = "_file"


def file_bucket(uri: Column, buckets: int = BUCKETS) -> Column:
    """The partition of a file within its flow."""
    return F.pmod(F.xxhash64(uri), F.lit(buckets)).cast("int")


def _stored(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).withColumn("entity", F.col("entity").cast("string"))


def loaded_rows(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a table with their ``entity`` and ``file_id``."""
    return _stored(spark, path).where(F.col(FILE).isNull()).drop(FILE, "bucket")


def loaded_files(spark: SparkSession, path: str) -> DataFrame:
    """The files a table holds: ``entity, file_id, uri, generation, updated_at, n_rows``."""
    return _stored(spark, path).where(F.col(FILE).isNotNull()).select("entity", "file_id", f"{FILE}.*")


def load_files(files: DataFrame, rows: DataFrame, path: str, buckets: int = BUCKETS) -> DataFrame:
    """Load the rows of ``files`` into the table at ``path``, which is made by the first load.

    ``files`` holds ``entity, file_id, uri, generation, updated_at``; ``rows`` holds ``file_id`` and the table's columns.
    Generations of a uri are ordered by these three last columns and then by ``file_id``. A table keeps the number of ``buckets``
    of its first load. Returns ``entity, n_files, rows_written, rows_deleted`` for every flow that changed.
    """
    spark = files.sparkSession
    version = F.struct("generation", "updated_at", "file_id")
    newest = files.groupBy("entity", "uri").agg(F.max(version).alias("version"))
    known = exists(spark, path)
    if known:
        before = loaded_files(spark, path).select(
            "entity", "uri", version.alias("loaded"), F.col("n_rows").alias("rows_deleted"))
        newest = newest.join(before, ["entity", "uri"], "left").where("loaded is null or version > loaded")
    else:
        newest = newest.withColumns({"loaded": F.lit(None).cast("struct<file_id:long>"), "rows_deleted": F.lit(0).cast("long")})
    changed = materialize(newest.select("entity", "uri", "version.*", F.col("loaded.file_id").alias("replaced"), "rows_deleted",
                                        file_bucket(F.col("uri"), buckets).alias("bucket")))
    place = bounded_broadcast(changed.select("file_id", "entity", "bucket"), MAX_BROADCAST_FILES)
    added = rows.join(place, "file_id")
    counts = added.groupBy("file_id").agg(F.count("*").alias("n_rows"))
    changed = materialize(changed.join(counts, "file_id", "left").fillna(0, ["n_rows", "rows_deleted"]))
    touched = changed.groupBy("entity").agg(F.collect_set("bucket").alias("buckets")).collect()
    if touched:
        entry = F.struct("uri", "generation", "updated_at", "n_rows")
        empty = added.limit(0).withColumn(FILE, F.lit(None).cast("struct<uri:string,generation:long,updated_at:timestamp,n_rows:long>"))
        out = empty.unionByName(added, allowMissingColumns=True).unionByName(
            changed.select("file_id", "entity", "bucket", entry.alias(FILE)), allowMissingColumns=True)
        if known:
            # Flows and buckets are configuration, so this condition stays short; it prunes whole partitions.
            inside = reduce(lambda a, b: a | b, [(F.col("entity") == t["entity"]) & F.col("bucket").isin(t["buckets"]) for t in touched])
            replaced = changed.where("replaced is not null").select(F.col("replaced").alias("file_id"))
            kept = _stored(spark, path).where(inside).join(bounded_broadcast(replaced, MAX_BROADCAST_FILES), "file_id", "left_anti")
            out = kept.unionByName(out)
        # A bucket with one huge file is split over several tasks and files.
        (out.hint("rebalance", "entity", "bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("entity", "bucket").parquet(path))
    return changed.groupBy("entity").agg(F.count("*").alias("n_files"), F.sum("n_rows").alias("rows_written"),
                                         F.sum("rows_deleted").alias("rows_deleted"))
