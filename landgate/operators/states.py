"""How messages move between delivery states over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landgate.functions.text import STATE_RANK, state_rank
from landgate.functions.times import utc_date
from landgate.operators.messages import cleaned_core


def known_states(comm: DataFrame) -> DataFrame:
    """Cleaned rows that tell a state and its time."""
    return cleaned_core(comm).where("estado is not null and event_at is not null")


def state_periods(comm: DataFrame) -> DataFrame:
    """One row per unbroken period of a message in one state.

    States at the same moment are reduced to the one that ranks highest, before anything is ordered.
    """
    moments = known_states(comm).groupBy("comm_id", "event_at").agg(F.max_by("estado", state_rank(F.col("estado"))).alias("estado"))
    in_order = Window.partitionBy("comm_id").orderBy("event_at")
    began = moments.withColumn("before", F.lag("estado").over(in_order)).where("before is null or before <> estado")
    until = F.lead("event_at").over(in_order)
    return began.select("comm_id", "estado", F.col("event_at").alias("valid_from"), until.alias("valid_to"),
                        until.isNull().alias("is_current"))


def states_at_day_end(periods: DataFrame) -> DataFrame:
    """Messages in each state at the end of each UTC day on which any message changed.

    A period adds one on the day it begins and takes one away on the day it ends; the running
    sum goes over one row per day.
    """
    begins = periods.select(utc_date(F.col("valid_from")).alias("day"), "estado", F.lit(1).alias("n"))
    ends = periods.where("valid_to is not null").select(utc_date(F.col("valid_to")).alias("day"), "estado", F.lit(-1).alias("n"))
    change = [F.sum(F.when(F.col("estado") == s, F.col("n")).otherwise(0)).alias(s) for s in STATE_RANK]
    days = begins.unionByName(ends).groupBy("day").agg(*change)
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = F.array(*[F.struct(F.lit(s).alias("estado"), F.sum(s).over(so_far).alias("n_messages")) for s in STATE_RANK])
    return days.select("day", totals.alias("totals")).select("day", F.inline("totals")).where("n_messages > 0")


def merge_key_conflicts(comm: DataFrame, files: DataFrame) -> DataFrame:
    """Messages with different states at one moment within a landing (a flow's files of one UTC day).

    ``files`` holds ``file_id, entity, updated_at``.
    """
    landed = files.select("file_id", "entity", utc_date(F.col("updated_at")).alias("landing_day"))
    ranked = F.struct((-state_rank(F.col("estado"))).alias("rank"), "estado")
    rows = known_states(comm).join(landed, "file_id").groupBy("entity", "landing_day", "comm_id", "event_at").agg(
        F.array_sort(F.collect_set(ranked)).alias("ranked"), F.count("*").alias("n_rows"),
        F.array_sort(F.collect_set("file_id")).alias("file_ids"))
    return rows.where(F.size("ranked") > 1).select(
        "entity", "landing_day", "comm_id", "event_at", F.col("ranked.estado").alias("estados"), "n_rows", "file_ids")
