"""CSV record rules checked against a plain Python reading of the same rules."""

from __future__ import annotations

import datetime as dt
import os
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from landgate.functions.csv_fields import parse_records
from landgate.plans import flows, landing

INTEGER = re.compile(r"[+-]?[0-9]+")
DAY = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")
DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")


def split_record(line: str, sep: str):
    """Fields of one record, or None when a quoted field never closes."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf, closed = i + 1, [], False
            while j < n:
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    closed = True
                    j += 1
                    break
                buf.append(line[j])
                j += 1
            if not closed or (j < n and line[j] != sep):
                return None
            fields.append("".join(buf))
            if j >= n:
                return fields
            i = j + 1
        else:
            j = line.find(sep, i)
            if j < 0:
                fields.append(line[i:])
                return fields
            fields.append(line[i:j])
            i = j + 1


def problem_of(line: str, sep: str):
    fields = split_record(line, sep)
    if fields is None:
        return "unclosed_quote", None
    if len(fields) != 7:
        return "field_count", fields
    user, fecha, cost = (f or None for f in (fields[1], fields[2], fields[4]))
    if user is not None and not (INTEGER.fullmatch(user) and -2**63 <= int(user) < 2**63):
        return "bad_user_id", fields
    if fecha is not None:
        try:
            ok = bool(DAY.fullmatch(fecha)) and dt.date.fromisoformat(fecha) is not None
        except ValueError:
            ok = False
        if not ok:
            return "bad_fecha", fields
    if cost is not None and not DECIMAL.fullmatch(cost):
        return "bad_cost", fields
    return None, fields


def expected_bad_rows(tables_dir: str):
    con = duckdb.connect()
    rows = con.execute(f"""
        WITH f AS (SELECT DISTINCT ON (file_id) * FROM read_parquet('{tables_dir}/landed_files.parquet')),
        fl AS (SELECT * FROM read_parquet('{tables_dir}/flows.parquet'))
        SELECT l.file_id, l.line_no, l.line, coalesce(fl.read_options['sep'], ',') AS sep
        FROM read_parquet('{tables_dir}/csv_lines.parquet') l JOIN f USING (file_id) JOIN fl USING (flow_id)
        WHERE fl.source_format = 'csv' AND NOT (ends_with(f.uri, '/') OR regexp_extract(f.uri, '[^/]*$') = '_SUCCESS')
    """).fetchall()
    out = {}
    for file_id, line_no, line, sep in rows:
        text = line[:-1] if line.endswith("\r") else line
        if line_no == 1 or text == "":
            continue
        problem, _ = problem_of(text, sep)
        out[(file_id, line_no)] = (problem, text)
    return out


def tables_of(scale):
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_bad_rows_match_brute_force(spark, scale):
    tables = tables_of(scale)
    expected = {k: v for k, v in expected_bad_rows(tables).items() if v[0] is not None}
    got = {(r.file_id, r.line_no): (r.problem, r.line) for r in landing.csv_bad_rows(spark, tables).collect()}
    assert got == expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_structure_counts_match_brute_force(spark, scale):
    tables = tables_of(scale)
    records = expected_bad_rows(tables)
    per_file = {}
    for (file_id, line_no), (problem, _) in records.items():
        n, bad, first = per_file.get(file_id, (0, 0, None))
        if problem is not None:
            first = line_no if first is None else min(first, line_no)
        per_file[file_id] = (n + 1, bad + (problem is not None), first)
    got = {r.file_id: (r.n_records, r.n_malformed, r.first_bad_line)
           for r in landing.csv_structure(spark, tables).collect()}
    assert {k: v for k, v in got.items() if v[0] > 0} == per_file


def test_quoted_fields_and_separators(spark):
    # Made-up receipt lines covering quoting, doubled quotes, short/long rows and bad values.
    lines = [
        (1, 1, "comm_id,user_id,fecha,estado,cost,currency,note", ","),
        (1, 2, '1,7,2026-10-01,Enviado,0.5,USD,"a, b"', ","),
        (1, 3, '2,7,2026-10-01,Enviado,0.5,USD,"say ""hi"""', ","),
        (1, 4, '3,7,2026-10-01,Enviado,"12,5",USD,', ","),
        (1, 5, '4,7,2026-10-01,Enviado,0.5,USD,"open', ","),
        (1, 6, "5,7,2026-10-01,Enviado,0.5,USD", ","),
        (1, 7, "6,x7,2026-10-01,Enviado,0.5,USD,", ","),
        (1, 8, "7,7,2026-02-30,Enviado,0.5,USD,", ","),
        (1, 9, "8,,,,,,\r", ","),
        (1, 10, "", ","),
        (2, 2, "9;7;2026-10-01;Leído;1.25;EUR;x,y", ";"),
    ]
    df = spark.createDataFrame(lines, "file_id long, line_no int, line string, sep string")
    got = {(r.file_id, r.line_no): (r.problem, r.fields) for r in parse_records(df).where("is_record").collect()}
    assert got[(1, 2)] == (None, ["1", "7", "2026-10-01", "Enviado", "0.5", "USD", "a, b"])
    assert got[(1, 3)][1][6] == 'say "hi"'
    assert got[(1, 4)][0] == "bad_cost"
    assert got[(1, 5)][0] == "unclosed_quote"
    assert got[(1, 6)][0] == "field_count"
    assert got[(1, 7)][0] == "bad_user_id"
    assert got[(1, 8)][0] == "bad_fecha"
    assert got[(1, 9)] == (None, ["8"] + [None] * 6)
    assert (1, 10) not in got
    assert got[(2, 2)] == (None, ["9", "7", "2026-10-01", "Leído", "1.25", "EUR", "x,y"])
    for file_id, line_no, text, sep in lines:
        if (file_id, line_no) in got:
            assert got[(file_id, line_no)][0] == problem_of(text.rstrip("\r"), sep)[0]


def test_receipt_costs_are_exact_decimals(spark, sf001):
    out = flows.receipt_costs_daily(spark, sf001)
    assert dict(out.dtypes)["total_cost"] == "decimal(18,4)"
    total = out.agg(F.sum("n_receipts")).first()[0]
    valid = landing.validate_csv(spark, sf001).where("valid").select("file_id")
    records = landing.csv_structure(spark, sf001).join(valid, "file_id").agg(F.sum("n_records")).first()[0]
    assert total == records


def csv_files_brute(tables_dir: str):
    con = duckdb.connect()
    return con.execute(f"""
        WITH f AS (SELECT DISTINCT ON (file_id) * FROM read_parquet('{tables_dir}/landed_files.parquet')),
        fl AS (SELECT * FROM read_parquet('{tables_dir}/flows.parquet'))
        SELECT f.file_id, f.uri FROM f JOIN fl USING (flow_id)
        WHERE fl.source_format = 'csv' AND NOT (ends_with(f.uri, '/') OR regexp_extract(f.uri, '[^/]*$') = '_SUCCESS')
    """).fetchall()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_csv_verdicts_and_receipts_match_brute_force(spark, scale):
    import decimal

    tables = tables_of(scale)
    records = expected_bad_rows(tables)
    malformed = {}
    for (file_id, _), (problem, _) in records.items():
        malformed[file_id] = malformed.get(file_id, 0) + (problem is not None)
    expected = {}
    for file_id, uri in csv_files_brute(tables):
        name = uri.rsplit("/", 1)[-1]
        if not uri.endswith(".csv"):
            reason = "wrong_extension"
        elif name.startswith(("_", ".")):
            reason = "unreadable"
        elif malformed.get(file_id, 0) > 0:
            reason = "schema_mismatch"
        else:
            reason = None
        n = malformed.get(file_id, 0) if reason in (None, "schema_mismatch") else 0
        expected[file_id] = (reason, n)
    got = {r.file_id: (r.reason, r.n_malformed) for r in landing.validate_csv(spark, tables).collect()}
    assert got == expected

    valid = {f for f, (reason, _) in expected.items() if reason is None}
    totals = {}
    con = duckdb.connect()
    lines = con.execute(f"""
        SELECT l.file_id, l.line_no, l.line, coalesce(fl.read_options['sep'], ',')
        FROM read_parquet('{tables}/csv_lines.parquet') l
        JOIN (SELECT DISTINCT ON (file_id) * FROM read_parquet('{tables}/landed_files.parquet')) f USING (file_id)
        JOIN read_parquet('{tables}/flows.parquet') fl USING (flow_id)""").fetchall()
    for file_id, line_no, line, sep in lines:
        text = line[:-1] if line.endswith("\r") else line
        if file_id not in valid or line_no == 1 or text == "":
            continue
        _, fields = problem_of(text, sep)
        currency = fields[5] or None
        fecha = dt.date.fromisoformat(fields[2]) if fields[2] else None
        key = (currency, fecha)
        n, ids, cost = totals.get(key, (0, set(), None))
        if fields[4]:
            cost = (cost or decimal.Decimal(0)) + decimal.Decimal(fields[4]).quantize(decimal.Decimal("0.0001"))
        totals[key] = (n + 1, ids | {fields[0] or None}, cost)
    got = {(r.currency, r.fecha): (r.n_receipts, r.n_messages, r.total_cost)
           for r in flows.receipt_costs_daily(spark, tables).collect()}
    assert got == {k: (n, len({i for i in ids if i is not None}), c) for k, (n, ids, c) in totals.items()}


def test_rejection_rates_add_up_to_the_verdicts(spark, sf001):
    rates = landing.rejection_rate_daily(spark, sf001)
    totals = rates.agg(F.sum("n_files"), F.sum("n_rejected")).first()
    verdicts = landing.validate_parquet(spark, sf001).unionByName(
        landing.validate_csv(spark, sf001).withColumnRenamed("n_malformed", "n_diffs"))
    assert totals[0] == verdicts.count() and totals[1] == verdicts.where(~F.col("valid")).count()
    for r in rates.collect():
        assert sum(r.by_reason.values()) == r.n_rejected and 0 <= r.rejection_rate <= 1
