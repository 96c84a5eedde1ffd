"""Jobs over the commit history of the trusted tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from landgate.operators import history as h
from landgate.sources.tables import Landing

DEFAULT_STALE_AS_OF = dt.datetime(2027, 1, 1, 0, 0, 0)


def last_operation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest data operation of each table, ignoring optimize and vacuum commits."""
    return h.last_operation(Landing(spark, tables_dir).table_history)


def latest_metric(spark: SparkSession, tables_dir: str, operation: str = "DELETE",
                  key: str = "numDeletedRows") -> DataFrame:
    """One counter from each table's newest commit of an operation (0 when none)."""
    return h.latest_metric(Landing(spark, tables_dir).table_history, operation, key)


def table_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load counters of each table's last operation."""
    return h.table_metrics(Landing(spark, tables_dir).table_history)


def merge_totals_by_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge counters summed over each table's whole history."""
    return h.merge_totals_by_table(Landing(spark, tables_dir).table_history)


def commit_activity_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commits and rows written per table, day and operation."""
    return h.commit_activity_daily(Landing(spark, tables_dir).table_history)


def stale_tables(spark: SparkSession, tables_dir: str, as_of=DEFAULT_STALE_AS_OF, days: int = 7) -> DataFrame:
    """Tables whose data has not changed for ``days`` days before ``as_of``."""
    return h.stale_tables(Landing(spark, tables_dir).table_history, as_of, days)


def history_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit of versions, gaps, repeats and out-of-order commits per table."""
    return h.history_integrity(Landing(spark, tables_dir).table_history)
