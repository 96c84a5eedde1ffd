"""Partner receipts by header, against a plain reading of the rules and under shuffled columns."""

from __future__ import annotations

import datetime as dt
import os
import random
import re

import pytest

from landgate.functions.csv_fields import RECEIPT_COLUMNS
from landgate.operators.by_header import read_by_header
from landgate.plans.landing import ingest_csv_by_header
from landgate.sources.tables import read_table
from tests.conftest import data_dir


def fields_of(text, sep):
    """Values of one line, or None where a quote never closes."""
    out, at = [], 0
    while True:
        if text[at:at + 1] == '"':
            quoted = re.compile('"((?:[^"]|"")*)"(?=' + re.escape(sep) + "|$)").match(text, at)
            if not quoted:
                return None
            out.append(quoted[1].replace('""', '"'))
            at = quoted.end()
        else:
            end = text.find(sep, at)
            end = len(text) if end < 0 else end
            out.append(text[at:end])
            at = end
        if at >= len(text):
            return out
        at += 1


def typed(values):
    """The seven contract values typed, or None if one is malformed."""
    user, day, cost = (values[i] for i in (1, 2, 4))
    try:
        if user is not None:
            assert re.fullmatch("[+-]?[0-9]+", user)
            user = int(user)
        if day is not None:
            assert re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", day)
            day = dt.date.fromisoformat(day)
        if cost is not None:
            assert re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", cost)
            cost = float(cost)
    except (AssertionError, ValueError):
        return None
    return (values[0], user, day, values[3], cost, *values[5:])


def plain(lines, sep):
    """Rows of one file, or None if it is refused."""
    lines = {n: text.removesuffix("\r") for n, text in lines.items()}
    header = fields_of(lines.get(1, "").removeprefix("﻿"), sep)
    names = [n.strip(" ").lower() for n in header or []]
    if "comm_id" not in names or any(names.count(c) > 1 for c in RECEIPT_COLUMNS):
        return None
    rows = []
    for n, text in sorted(lines.items()):
        if n > 1 and text:
            values = fields_of(text, sep)
            if values is None or len(values) != len(names):
                return None
            values = typed([(values[names.index(c)] or None) if c in names else None for c in RECEIPT_COLUMNS])
            if values is None:
                return None
            rows.append((n, *values))
    return rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_partner_files_equal_plain_reading(spark, scratch, scale):
    tables = data_dir(scale)
    found = ingest_csv_by_header(spark, tables, out_dir=scratch)
    assert found.columns == ["file_id", "line_no", *RECEIPT_COLUMNS]
    seps = {r.flow_id: (r.read_options or {}).get("sep", ",") for r in read_table(spark, tables, "flows").collect()}
    lines = {}
    for r in read_table(spark, tables, "partner_lines").collect():
        lines.setdefault(r.file_id, {})[r.line_no] = r.line
    read = {r.file_id: plain(lines.get(r.file_id, {}), seps[r.flow_id]) for r in read_table(spark, tables, "partner_files").collect()}
    want = sorted((i, *row) for i, rows in read.items() for row in rows or [])
    assert len(want) > 100
    assert sorted((tuple(r) for r in found.collect()), key=lambda r: r[:2]) == want
    refused = spark.read.parquet(os.path.join(scratch, "refused")).collect()
    assert {r.file_id for r in refused} == {i for i, rows in read.items() if rows is None}
    assert len({r.reason for r in refused}) > 3


def test_order_of_columns_changes_no_row(spark):
    # Made-up receipts with one column that the contract does not know.
    header = [" Comm_ID", '"user_id"', "FECHA", "estado", "cost ", "lote", "note"]
    records = [["1", "7", "2026-10-01", "Enviado", "1.5", "x", '"a, ""b"""'], ["2", "", "", "", "", "", ""]]
    rng, texts = random.Random(4), []
    for i in range(20):
        order = rng.sample(range(7), 7) if i else range(7)
        texts += [(i, n + 1, ",".join(row[c] for c in order)) for n, row in enumerate([header, *records])]
    lines = spark.createDataFrame(texts, "file_id long, line_no int, line string")
    read = read_by_header(lines.select("file_id").distinct().selectExpr("file_id", "',' as sep"), lines)
    assert read.refused.count() == 0
    assert {tuple(r)[1:] for r in read.rows.collect()} == {
        (2, "1", 7, dt.date(2026, 10, 1), "Enviado", 1.5, None, 'a, "b"'), (3, "2", None, None, None, None, None, None)}
    assert read.rows.count() == 40
