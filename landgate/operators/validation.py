"""File verdicts: extension, readability, schema and CSV structure, then report messages.

Checks run cheapest first and the first failure wins. Each verdict has a
stable ``reason`` code and the report ``message`` users see.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landgate.functions.csv_fields import field_value, parse_records, separator, split_fields
from landgate.functions.paths import is_hidden

# Report messages by failure reason, for Parquet and for CSV flows.
PARQUET_MESSAGES = {
    "wrong_extension": "They are not Parquet files",
    "not_parquet": "They are not Parquet files",
    "unreadable": "Error while reading file",
}
SCHEMA_MISMATCH_PREFIX = "schema does not match in the columns: "
CSV_MESSAGES = {
    "wrong_extension": "They are not CSV files",
    "unreadable": "Error while reading file",
    "schema_mismatch": "Schema does not match",
}
UNKNOWN_PREFIX = "Unknown error: "


def _lookup(mapping: dict, key: Column) -> Column:
    expr = None
    for k, v in mapping.items():
        expr = F.when(key == k, F.lit(v)) if expr is None else expr.when(key == k, F.lit(v))
    return expr


def failure_message(fmt: Column, reason: Column, fields: Column | None = None,
                    error_text: Column | None = None) -> Column:
    """The report message of a failure (null for a pass).

    ``fields`` are the differing schema fields of a Parquet schema mismatch;
    ``error_text`` is the raw error of a failure with no known reason.
    """
    fields = fields if fields is not None else F.array().cast("array<string>")
    parquet = (F.when(reason == "schema_mismatch",
                      F.concat(F.lit(SCHEMA_MISMATCH_PREFIX), F.array_join(F.sort_array(fields), ", ")))
               .otherwise(_lookup(PARQUET_MESSAGES, reason)))
    csv = _lookup(CSV_MESSAGES, reason)
    known = F.when(fmt == "parquet", parquet).when(fmt == "csv", csv)
    text = error_text if error_text is not None else reason
    unknown = F.concat(F.lit(UNKNOWN_PREFIX), F.lower(F.coalesce(text, F.lit(""))))
    return F.when(reason.isNull(), F.lit(None)).otherwise(F.coalesce(known, unknown))


def validate_parquet(candidates: DataFrame, readable_ids: DataFrame, diffs: DataFrame) -> DataFrame:
    """One verdict per candidate Parquet file.

    ``candidates``: ``(file_id, flow_id, path)``; ``readable_ids``: file ids
    whose footer could be read; ``diffs``: nested schema differences.
    """
    diff_summary = diffs.groupBy("file_id").agg(
        F.count("*").alias("n_diffs"), F.collect_list("field").alias("_fields"))
    readable = readable_ids.select("file_id").distinct().withColumn("_readable", F.lit(True))
    out = candidates.join(readable, "file_id", "left").join(diff_summary, "file_id", "left")
    reason = (
        F.when(~F.col("path").endswith(".parquet"), F.lit("wrong_extension"))
        .when(is_hidden(F.col("path")), F.lit("unreadable"))
        .when(F.col("_readable").isNull(), F.lit("not_parquet"))
        .when(F.coalesce(F.col("n_diffs"), F.lit(0)) > 0, F.lit("schema_mismatch"))
    )
    out = out.withColumn("reason", reason)
    return out.select(
        "file_id", "flow_id", "path", F.col("reason").isNull().alias("valid"), "reason",
        failure_message(F.lit("parquet"), F.col("reason"), F.col("_fields")).alias("message"),
        F.when(F.col("reason").isin("wrong_extension", "unreadable", "not_parquet"), F.lit(0))
        .otherwise(F.coalesce(F.col("n_diffs"), F.lit(0))).cast("long").alias("n_diffs"),
    )


def parsed_csv_records(csv_files: DataFrame, csv_lines: DataFrame, known_seps: list[str] | None = None) -> DataFrame:
    """Lines of the given CSV files analysed as records under each flow's separator.

    ``csv_files`` holds ``(file_id, sep)``; ``known_seps`` lists the separators
    the flows declare, so each gets one compiled pattern.
    """
    lines = csv_lines.join(csv_files.select("file_id", "sep"), "file_id")
    return parse_records(lines, known_seps=known_seps)


def csv_structure(records: DataFrame) -> DataFrame:
    """Per CSV file: records, malformed records and the first malformed line."""
    bad = F.col("problem").isNotNull()
    counted = records.groupBy("file_id").agg(
        F.count_if(F.col("is_record")).alias("n_records"),
        F.count_if(F.col("is_record") & bad).alias("n_malformed"),
        F.min(F.when(F.col("is_record") & bad, F.col("line_no"))).alias("first_bad_line"),
    )
    return counted


def csv_bad_rows(records: DataFrame) -> DataFrame:
    """Every malformed record with its first problem and its raw text."""
    return (records.where(F.col("is_record") & F.col("problem").isNotNull())
            .select("file_id", "line_no", "problem", F.col("text").alias("line")))


def validate_csv(candidates: DataFrame, structure: DataFrame) -> DataFrame:
    """One verdict per candidate CSV file: extension, then hidden name, then every record."""
    out = candidates.join(structure.select("file_id", "n_malformed"), "file_id", "left")
    reason = (
        F.when(~F.col("path").endswith(".csv"), F.lit("wrong_extension"))
        .when(is_hidden(F.col("path")), F.lit("unreadable"))
        .when(F.coalesce(F.col("n_malformed"), F.lit(0)) > 0, F.lit("schema_mismatch"))
    )
    out = out.withColumn("reason", reason)
    return out.select(
        "file_id", "flow_id", "path", F.col("reason").isNull().alias("valid"), "reason",
        failure_message(F.lit("csv"), F.col("reason")).alias("message"),
        F.when(F.col("reason").isin("wrong_extension", "unreadable"), F.lit(0))
        .otherwise(F.coalesce(F.col("n_malformed"), F.lit(0))).cast("long").alias("n_malformed"),
    )


def classify_failures(parquet_verdicts: DataFrame, csv_verdicts: DataFrame) -> DataFrame:
    """Rejected files of both formats with reason and report message."""
    p = parquet_verdicts.where(~F.col("valid")).select("file_id", F.lit("parquet").alias("format"), "reason", "message")
    c = csv_verdicts.where(~F.col("valid")).select("file_id", F.lit("csv").alias("format"), "reason", "message")
    return p.unionByName(c)


def validation_summary(rejected: DataFrame) -> DataFrame:
    """Rejected files grouped by entity and message; ``rejected`` has entity, message, file_id, path."""
    return rejected.groupBy("entity", "message").agg(
        F.count_distinct("file_id").alias("n_files"),
        F.sort_array(F.collect_list("path")).alias("files"),
    )


def summary_text(summary: DataFrame) -> DataFrame:
    """The validation summary of each entity as one text, as a run record keeps it."""
    item = F.concat(F.lit("{'message': '"), F.col("message"), F.lit("', 'files': ['"),
                    F.array_join("files", "', '"), F.lit("']}"))
    return summary.groupBy("entity").agg(
        F.concat(F.lit("["), F.array_join(F.sort_array(F.collect_list(item)), ", "), F.lit("]")).alias("data_error"))


def csv_file_separators(csv_candidates: DataFrame, flows: DataFrame) -> DataFrame:
    """``(file_id, sep)`` for CSV files from their flow's reader options."""
    seps = flows.select("flow_id", separator(F.col("read_options")).alias("sep"))
    return csv_candidates.join(seps, "flow_id").select("file_id", "sep")


def header_conformance(files: DataFrame, first_lines: DataFrame, contracts: DataFrame) -> DataFrame:
    """Whether each CSV file's header carries its contract's names, and in which order.

    ``files`` holds ``file_id, entity, contract_id, sep``; ``first_lines`` ``file_id, line``;
    ``contracts`` ``contract_id, names``. Repeats of a header name count as extra. Files without a
    first line have nulls.
    """
    text = F.regexp_replace(F.col("line"), "^﻿|\r$", "")
    named = files.join(first_lines, "file_id", "left").join(contracts, "contract_id", "left")
    names = F.transform(split_fields(text, F.col("sep")), lambda f: F.coalesce(field_value(f), F.lit("")))
    named = named.withColumn("header", F.when(F.col("line").isNotNull(), names))
    odd = F.filter("header", lambda n, i: ~F.array_contains("names", n) | (F.array_position("header", n) <= i))
    found = named.withColumns({"missing": F.array_except("names", "header"), "extra": odd})
    return found.select("file_id", "entity", "header", "missing", "extra",
                        ((F.size("missing") == 0) & (F.size("extra") == 0) & F.col("header").isNotNull()).alias("match"),
                        (F.col("header") == F.col("names")).alias("conforms")).withColumn(
        "match", F.when(F.col("header").isNotNull(), F.col("match"))).withColumnRenamed("match", "names_match")
