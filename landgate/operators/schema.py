"""Comparing the schema each Parquet file declares with its flow's contract.

Schemas are rows: ``(path array<string>, data_type string)``, one per field and
nesting level, where a struct has a row of its own and one per child. Paths are
arrays because field names may contain dots; they compare case-sensitively.
Field order and nullability are ignored and types are compared exactly (no
widening), so ``int`` differs from ``bigint``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def expected_fields(files: DataFrame, contract_fields: DataFrame) -> DataFrame:
    """Contract fields per file: ``files`` holds ``(file_id, contract_id)``."""
    contracts = contract_fields.select("contract_id", "path", "data_type")
    return files.select("file_id", "contract_id").join(contracts, "contract_id")


def _container(data_type: Column) -> Column:
    """Kind of a type whose children are compared one by one; null for other types."""
    return (F.when(data_type.startswith("struct<"), F.lit("struct"))
            .when(data_type.startswith("array<struct<"), F.lit("array_struct")))


def paired_fields(file_fields: DataFrame, files: DataFrame, contract_fields: DataFrame) -> DataFrame:
    """Actual and expected type side by side for every path on either side.

    Equivalent to a full outer join on ``(file_id, path)``, written as one
    aggregation so that it shuffles once and never multiplies rows.
    """
    actual = (file_fields.join(files.select("file_id", "contract_id"), "file_id")
              .select("file_id", "contract_id", "path", F.col("data_type").alias("actual"),
                      F.lit(None).cast("string").alias("expected")))
    expected = (expected_fields(files, contract_fields)
                .select("file_id", "contract_id", "path", F.lit(None).cast("string").alias("actual"),
                        F.col("data_type").alias("expected")))
    return (actual.unionByName(expected)
            .groupBy("file_id", "path")
            .agg(F.max("contract_id").alias("contract_id"), F.max("actual").alias("actual"),
                 F.max("expected").alias("expected")))


def _kind(top_level_only: bool) -> Column:
    a, e = F.col("actual"), F.col("expected")
    kind = F.when(e.isNull(), F.lit("extra")).when(a.isNull(), F.lit("missing")).when(a == e, F.lit(None))
    if not top_level_only:
        kind = kind.when(_container(a).isNotNull() & (_container(a) == _container(e)), F.lit(None))
    return kind.otherwise(F.lit("type"))


def schema_diff(file_fields: DataFrame, files: DataFrame, contract_fields: DataFrame) -> DataFrame:
    """Top-level columns a file lacks (``missing``), adds (``extra``) or retypes (``type``)."""
    top = file_fields.where(F.size("path") == 1)
    contract_top = contract_fields.where(F.size("path") == 1)
    pairs = paired_fields(top, files, contract_top)
    return (pairs.withColumn("kind", _kind(True)).where(F.col("kind").isNotNull())
            .select("file_id", F.col("path")[0].alias("column"), "kind", "expected", "actual"))


def nested_schema_diff(file_fields: DataFrame, files: DataFrame, contract_fields: DataFrame) -> DataFrame:
    """Differences at every nesting level, each reported at its highest level only.

    Two structs at the same path are not a difference themselves; their
    children are compared. Any other type difference, or a path on one side
    only, is one row, and nothing below it is reported.
    """
    pairs = paired_fields(file_fields, files, contract_fields)
    diffs = pairs.withColumn("kind", _kind(False)).where(F.col("kind").isNotNull())
    # Each difference's proper ancestors; one that is itself a difference hides it.
    ancestors = F.when(F.size("path") > 1, F.transform(F.sequence(F.lit(1), F.size("path") - 1),
                                                       lambda i: F.slice("path", F.lit(1), i)))
    below = (diffs.select("file_id", "path", F.explode(ancestors).alias("ancestor"))
             .join(diffs.select("file_id", F.col("path").alias("ancestor")), ["file_id", "ancestor"], "left_semi")
             .select("file_id", "path"))
    kept = diffs.join(below, ["file_id", "path"], "left_anti")
    return kept.select("file_id", "path", F.array_join("path", ".").alias("field"), "kind", "expected", "actual")


def contract_field_conformance(file_fields: DataFrame, files: DataFrame, contract_fields: DataFrame) -> DataFrame:
    """Per contract field: readable files carrying it exactly, missing it, or retyping it."""
    pairs = paired_fields(file_fields, files, contract_fields).where(F.col("expected").isNotNull())
    counts = pairs.groupBy("contract_id", "path").agg(
        F.count("*").alias("n_files"),
        F.count_if(F.col("actual") == F.col("expected")).alias("n_exact"),
        F.count_if(F.col("actual").isNull()).alias("n_missing"),
        F.count_if(F.col("actual").isNotNull() & (F.col("actual") != F.col("expected"))).alias("n_type"),
    )
    fields = contract_fields.select("contract_id", "path").distinct()
    out = fields.join(counts, ["contract_id", "path"], "left").na.fill(0, ["n_files", "n_exact", "n_missing", "n_type"])
    return out.select(
        "contract_id", F.array_join("path", ".").alias("field"), "n_files", "n_exact", "n_missing", "n_type",
        F.when(F.col("n_files") > 0, F.col("n_exact") / F.col("n_files")).alias("share_exact"),
    )
