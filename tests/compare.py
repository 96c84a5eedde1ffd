"""Comparing Spark results with DuckDB results as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from landgate.sources.tables import TABLE_NAMES


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, int):
        return v
    if hasattr(v, "asDict"):
        return tuple(sorted((k, norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def key(row):
    return tuple((x is None, repr(x)) for x in row)


def rows_of_spark(df, columns):
    return sorted((tuple(norm(r[c]) for c in columns) for r in df.collect()), key=key)


def rows_of_duck(con, sql):
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, sorted((tuple(norm(x) for x in r) for r in res.fetchall()), key=key)


def assert_same(spark_df, con, sql, float_tol=1e-6):
    cols, expected = rows_of_duck(con, sql)
    assert spark_df.columns == cols, f"columns differ: {spark_df.columns} vs {cols}"
    got = rows_of_spark(spark_df, cols)
    assert len(got) == len(expected), f"row counts differ: spark {len(got)} vs duckdb {len(expected)}"
    for g, e in zip(got, expected):
        if g != e:
            for a, b in zip(g, e):
                if isinstance(a, float) and isinstance(b, float):
                    assert math.isclose(a, b, rel_tol=float_tol, abs_tol=1e-9), (g, e)
                else:
                    assert a == b, f"rows differ:\n spark  {g}\n duckdb {e}"
