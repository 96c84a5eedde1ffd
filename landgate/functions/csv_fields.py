"""Splitting and checking CSV records with JVM regular expressions.

A record is one line. Fields are separated by the flow's one-character
separator; a field that starts with a double quote runs to the next unpaired
quote, and a doubled quote inside it stands for one quote.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Columns of the receipts contract, in file order.
RECEIPT_COLUMNS = ["comm_id", "user_id", "fecha", "estado", "cost", "currency", "note"]

# Problems a record can have, in the order they are checked.
PROBLEMS = ["unclosed_quote", "field_count", "bad_user_id", "bad_fecha", "bad_cost"]

# Text between quotes, quotes doubled. Possessive, so that long fields need no stack.
_QUOTED = '"[^"]*+(?:""[^"]*+)*+"'
_CLOSED_QUOTED = f"^{_QUOTED}$"
_INTEGER = r"^[+-]?[0-9]+$"
_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def separator(read_options: Column) -> Column:
    """The declared separator of a flow's reader options; ',' by default."""
    return F.coalesce(F.try_element_at(read_options, F.lit("sep")), F.lit(","))


def strip_cr(line: Column) -> Column:
    """A line without its trailing carriage return."""
    return F.regexp_replace(line, "\r$", "")


def field_pattern(sep: str) -> str:
    """Regular expression matching one separator and the field after it."""
    esc = sep if sep.isalnum() else "\\" + sep
    return f"{esc}({_QUOTED}(?={esc}|$)|[^{esc}]*)"


def split_fields(line: Column, sep: Column, known_seps: list[str] | None = None) -> Column:
    """Raw fields of a record (quotes still on) as array<string>.

    With ``known_seps`` each separator gets its own literal pattern, compiled
    once; otherwise the pattern is built per row from ``sep``.
    """
    text = F.concat(sep, line)
    esc = F.when(sep.rlike("^[A-Za-z0-9]$"), sep).otherwise(F.concat(F.lit("\\"), sep))
    pattern = F.concat(esc, F.lit(f"({_QUOTED}(?="), esc, F.lit("|$)|[^"), esc, F.lit("]*)"))
    per_row = F.regexp_extract_all(text, pattern, F.lit(1))
    if not known_seps:
        return per_row
    out = None
    for s in known_seps:
        branch = F.regexp_extract_all(text, F.lit(field_pattern(s)), F.lit(1))
        out = F.when(sep == s, branch) if out is None else out.when(sep == s, branch)
    return out.otherwise(per_row)


def unclosed_quote(raw_fields: Column) -> Column:
    """Whether a field opens a quote that never closes on its line."""
    return F.exists(raw_fields, lambda f: f.startswith('"') & ~f.rlike(_CLOSED_QUOTED))


def field_value(raw: Column) -> Column:
    """Field text with quotes removed; empty fields are null."""
    unquoted = F.when(
        raw.rlike(_CLOSED_QUOTED),
        F.regexp_replace(F.substring(raw, F.lit(2), F.length(raw) - F.lit(2)), '""', '"'),
    ).otherwise(raw)
    return F.when(unquoted != "", unquoted)


def is_integer_text(c: Column) -> Column:
    """Base-10 integer text that fits a long."""
    return c.rlike(_INTEGER) & c.try_cast("long").isNotNull()


def is_day_text(c: Column) -> Column:
    """A valid yyyy-MM-dd date."""
    return c.rlike(_DAY) & F.try_to_date(c, "yyyy-MM-dd").isNotNull()


def is_decimal_text(c: Column) -> Column:
    """A plain decimal number (no exponent)."""
    return c.rlike(_DECIMAL)


def parse_records(lines, sep_col: str = "sep", known_seps: list[str] | None = None):
    """Add record analysis to a frame of (file_id, line_no, line, sep).

    Adds ``text`` (line without a trailing CR), ``is_record`` (not the header,
    not empty), ``fields`` (the seven field values, quotes removed) and
    ``problem`` (the first problem, null for a well-formed record).
    """
    text = strip_cr(F.col("line"))
    df = lines.withColumn("text", text)
    df = df.withColumn("is_record", (F.col("line_no") > 1) & (F.col("text") != ""))
    raw = F.when(F.col("is_record"), split_fields(F.col("text"), F.col(sep_col), known_seps))
    parsed = bind(raw, lambda r: bind(F.transform(r, field_value), lambda f: F.struct(
        f.alias("fields"), first_problem(r, f).alias("problem"))))
    return df.withColumn("parsed", parsed).withColumns(
        {"fields": F.col("parsed.fields"), "problem": F.col("parsed.problem")}).drop("parsed")


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def first_problem(raw_fields: Column, fields: Column, n_fields: Column | int = len(RECEIPT_COLUMNS)) -> Column:
    """The first problem of a record; ``fields`` are its values in the contract's order, ``n_fields`` how many it must have."""
    user, fecha, cost = F.get(fields, F.lit(1)), F.get(fields, F.lit(2)), F.get(fields, F.lit(4))
    return (
        F.when(raw_fields.isNull(), F.lit(None))
        .when(unclosed_quote(raw_fields), F.lit("unclosed_quote"))
        .when(F.size(raw_fields) != n_fields, F.lit("field_count"))
        .when(user.isNotNull() & ~is_integer_text(user), F.lit("bad_user_id"))
        .when(fecha.isNotNull() & ~is_day_text(fecha), F.lit("bad_fecha"))
        .when(cost.isNotNull() & ~is_decimal_text(cost), F.lit("bad_cost"))
    )


def typed_receipt_columns() -> list[Column]:
    """Typed receipt columns from the parsed ``fields`` array."""
    f = F.col("fields")
    return [
        f[0].alias("comm_id"),
        f[1].try_cast("long").alias("user_id"),
        F.try_to_date(f[2], "yyyy-MM-dd").alias("fecha"),
        f[3].alias("estado"),
        f[4].try_cast("double").alias("cost"),
        f[5].alias("currency"),
        f[6].alias("note"),
    ]
