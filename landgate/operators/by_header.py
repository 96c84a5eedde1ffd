"""Receipts read by the names in each file's own header.

Senders order, rename and add columns as they like. Each value goes to the contract field that its column names, so
moving a file's columns changes nothing. A file is refused whole if its header is of no use or any record is malformed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landgate.functions.csv_fields import (
    RECEIPT_COLUMNS, bind, field_value, first_problem, split_fields, strip_cr, typed_receipt_columns,
)
from landgate.session import MAX_BROADCAST_FILES, bounded_broadcast, materialize


@dataclass
class ReadByHeader:
    """Typed ``rows`` of the good files; ``refused`` files with a reason and the line it was found on."""

    rows: DataFrame
    refused: DataFrame


def column_places(files: DataFrame, first_lines: DataFrame) -> DataFrame:
    """Where each contract field stands in each file.

    ``files`` holds ``file_id, sep``; ``first_lines`` ``file_id, line``. Returns ``file_id, sep, n_columns``, ``places`` (for
    every field its column counted from 1, or 0) and ``reason``: ``no_header``, ``no_comm_id``, ``repeated_field`` or null. Names
    match after trimming blanks and ignoring case.
    """
    line = F.regexp_replace(strip_cr(F.col("line")), "^﻿", "")
    names = F.transform(split_fields(line, F.col("sep")), lambda f: F.lower(F.trim(F.coalesce(field_value(f), F.lit("")))))
    found = files.join(first_lines, "file_id", "left").withColumn("names", names)
    repeated = F.exists(F.array(*map(F.lit, RECEIPT_COLUMNS)), lambda c: F.size(F.filter("names", lambda n: n == c)) > 1)
    places = F.array(*[F.array_position("names", c).cast("int") for c in RECEIPT_COLUMNS])
    reason = (F.when(F.col("line").isNull(), "no_header").when(~F.array_contains("names", "comm_id"), "no_comm_id")
              .when(repeated, "repeated_field"))
    return found.select("file_id", "sep", F.size("names").alias("n_columns"), places.alias("places"), reason.alias("reason"))


def read_by_header(files: DataFrame, lines: DataFrame, known_seps: list[str] | None = None) -> ReadByHeader:
    """Read receipt files whose columns stand in any order.

    ``files`` holds ``file_id, sep``, one row per file; ``lines`` ``file_id, line_no, line``. Every record is parsed once; lines are
    not gathered by file, so one huge file is spread over many tasks.
    """
    places = materialize(column_places(files, lines.where("line_no = 1").select("file_id", "line")))
    usable = bounded_broadcast(places.where("reason is null").drop("reason"), MAX_BROADCAST_FILES)
    text = strip_cr(F.col("line"))
    records = lines.where((F.col("line_no") > 1) & (text != "")).join(usable, "file_id")

    def parsed(raw):
        in_order = lambda values: F.transform("places", lambda p: F.when(p > 0, F.get(values, p - 1)))
        return bind(bind(F.transform(raw, field_value), in_order), lambda fields: F.struct(
            fields.alias("fields"), first_problem(raw, fields, F.col("n_columns")).alias("problem")))

    records = records.select("file_id", "line_no", bind(split_fields(text, F.col("sep"), known_seps), parsed).alias("record"))
    records = materialize(records.select("file_id", "line_no", "record.*"))
    first = F.min(F.struct("line_no", F.col("problem").alias("reason"))).alias("first")
    malformed = records.where("problem is not null").groupBy("file_id").agg(first).select("file_id", "first.reason", "first.line_no")
    refused = materialize(malformed.unionByName(places.where("reason is not null").select("file_id", "reason", F.lit(1).alias("line_no"))))
    good = records.join(bounded_broadcast(refused.select("file_id"), MAX_BROADCAST_FILES), "file_id", "left_anti")
    return ReadByHeader(good.select("file_id", "line_no", *typed_receipt_columns()), refused)
