"""Load metrics from trusted-table commit histories, many tables at once.

A history has one row per commit: ``table_path, version, committed_at,
operation, operation_metrics`` (counters as text). Listings may repeat a
commit; repeats of ``(table_path, version)`` are copies and count once.
Commits are ordered by ``committed_at`` and then by ``version``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landgate.functions.metrics import metric
from landgate.functions.times import as_timestamp, utc_date, whole_days_between, MICROS_PER_DAY

# Table-maintenance commits, which change no rows.
MAINTENANCE_OPERATIONS = ["OPTIMIZE", "VACUUM START", "VACUUM END"]
# Commits that change a table's data.
DATA_OPERATIONS = ["WRITE", "CREATE TABLE", "MERGE", "DELETE", "UPDATE", "STREAMING UPDATE"]


def distinct_commits(history: DataFrame) -> DataFrame:
    """One row per table and version."""
    return history.dropDuplicates(["table_path", "version"])


def _order():
    return F.struct("committed_at", "version")


def last_operation(history: DataFrame) -> DataFrame:
    """Latest commit per table other than maintenance; nulls when there is none."""
    data = ~F.col("operation").isin(MAINTENANCE_OPERATIONS)
    last = F.max_by(F.struct("operation", "version", "committed_at"), F.when(data, _order()))
    return (distinct_commits(history).groupBy("table_path").agg(last.alias("c"))
            .select("table_path", F.col("c.operation").alias("operation"), F.col("c.version").alias("version"),
                    F.col("c.committed_at").alias("committed_at")))


def latest_metric(history: DataFrame, operation: str = "DELETE", key: str = "numDeletedRows") -> DataFrame:
    """Counter ``key`` of each table's newest ``operation`` commit.

    0 when the table has no such commit; null when the commit lacks the key
    or its text is not an integer.
    """
    latest = F.max_by(F.struct("version", F.col("operation_metrics").alias("m")),
                      F.when(F.col("operation") == operation, _order()))
    return (distinct_commits(history).groupBy("table_path").agg(latest.alias("c"))
            .select("table_path", F.col("c.version").alias("version"),
                    F.when(F.col("c").isNull(), F.lit(0).cast("long"))
                    .otherwise(metric(F.col("c.m"), key)).alias("value")))


def table_metrics(history: DataFrame) -> DataFrame:
    """Counters of each table's last operation, in one aggregation.

    After a MERGE: rows updated and inserted. Otherwise: output rows of the
    last operation and deleted rows of the latest DELETE in the whole history.
    The columns of the branch not taken are null.
    """
    data = ~F.col("operation").isin(MAINTENANCE_OPERATIONS)
    m = F.col("operation_metrics")
    agg = distinct_commits(history).groupBy("table_path").agg(
        F.max_by(F.struct("operation", m.alias("m")), F.when(data, _order())).alias("last"),
        F.max_by(m, F.when(F.col("operation") == "DELETE", _order())).alias("last_delete"),
        F.count_if(F.col("operation") == "DELETE").alias("_n_delete"),
    )
    op = F.col("last.operation")
    is_merge = op == "MERGE"
    return agg.select(
        "table_path", op.alias("last_operation"),
        F.when(is_merge, metric(F.col("last.m"), "numTargetRowsUpdated")).alias("num_rows_updated"),
        F.when(is_merge, metric(F.col("last.m"), "numTargetRowsInserted")).alias("num_rows_inserted"),
        F.when(op.isNull(), F.lit(0).cast("long")).when(~is_merge, metric(F.col("last.m"), "numOutputRows"))
        .alias("num_output_rows"),
        F.when(is_merge, F.lit(None).cast("long")).when(F.col("_n_delete") == 0, F.lit(0).cast("long"))
        .otherwise(metric(F.col("last_delete"), "numDeletedRows")).alias("num_deleted_rows"),
    )


def merge_totals_by_table(history: DataFrame) -> DataFrame:
    """Sums of merge counters over each table's whole history."""
    m = F.col("operation_metrics")
    u, i, d = (metric(m, "numTargetRowsUpdated"), metric(m, "numTargetRowsInserted"),
               metric(m, "numTargetRowsDeleted"))
    return (distinct_commits(history).where(F.col("operation") == "MERGE").groupBy("table_path").agg(
        F.count("*").alias("n_merges"), F.sum(u).alias("rows_updated"), F.sum(i).alias("rows_inserted"),
        F.sum(d).alias("rows_deleted"), F.count_if(u.isNull() | i.isNull() | d.isNull()).alias("n_unparsed")))


def commit_activity_daily(history: DataFrame) -> DataFrame:
    """Commits and rows written per table, UTC day and operation."""
    return (distinct_commits(history)
            .groupBy("table_path", utc_date(F.col("committed_at")).alias("day"), "operation")
            .agg(F.count_distinct("version").alias("n_commits"),
                 F.coalesce(F.sum(metric(F.col("operation_metrics"), "numOutputRows")), F.lit(0)).cast("long")
                 .alias("rows_written")))


def stale_tables(history: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Tables with no data commit in the ``days`` days before ``as_of``."""
    as_of_ts = as_timestamp(as_of)
    last = F.max(F.when(F.col("operation").isin(DATA_OPERATIONS), F.col("committed_at")))
    out = distinct_commits(history).groupBy("table_path").agg(last.alias("last_data_commit"))
    limit = F.unix_micros(as_of_ts) - F.lit(days * MICROS_PER_DAY)
    return (out.where(F.col("last_data_commit").isNull() | (F.unix_micros("last_data_commit") < limit))
            .select("table_path", "last_data_commit",
                    whole_days_between(as_of_ts, F.col("last_data_commit")).alias("idle_days")))


VERSION_BLOCK = 1024


def history_integrity(history: DataFrame) -> DataFrame:
    """Versions, gaps, repeated entries and commits timed before their predecessor.

    A commit's predecessor is the greatest present version below it. So that
    one table with a very long history does not land in one task, versions are
    cut into blocks: predecessors are found inside each block (a window per
    table and block), and the first version of a block takes the last commit
    of the nearest earlier block (a window over the few block rows per table).
    """
    raw = history.groupBy("table_path").agg(
        F.count("*").alias("_rows"),
        F.count_distinct("version").alias("n_versions"),
        F.max("version").alias("max_version"),
        F.bool_and(F.col("operation").isin(MAINTENANCE_OPERATIONS)).alias("maintenance_only"),
        F.count_distinct(F.when(F.col("version") >= 0, F.col("version"))).alias("_non_negative"),
    )
    commits = (distinct_commits(history).select("table_path", "version", "committed_at")
               .withColumn("blk", F.floor(F.col("version") / VERSION_BLOCK)))
    inside = Window.partitionBy("table_path", "blk").orderBy("version")
    commits = commits.withColumn("_prev", F.lag("committed_at").over(inside))
    blocks = (commits.groupBy("table_path", "blk")
              .agg(F.min("version").alias("version"), F.max_by("committed_at", "version").alias("_last"))
              .withColumn("_before", F.lag("_last").over(Window.partitionBy("table_path").orderBy("blk")))
              .select("table_path", "blk", "version", "_before"))
    steps = (commits.join(blocks, ["table_path", "blk", "version"], "left")
             .withColumn("_prev", F.coalesce("_prev", "_before"))
             .groupBy("table_path").agg(
                 F.count_if((F.col("version") > 0) & (F.col("committed_at") < F.col("_prev"))).alias("out_of_order"),
                 F.count_if((F.col("version") > 0) & (F.col("committed_at") == F.col("_prev"))).alias("tied")))
    return raw.join(steps, "table_path").select(
        "table_path", "n_versions", "max_version",
        F.greatest(F.col("max_version") + 1 - F.col("_non_negative"), F.lit(0)).alias("missing_versions"),
        (F.col("_rows") - F.col("n_versions")).alias("repeated_rows"),
        "out_of_order", "tied", "maintenance_only",
    )
