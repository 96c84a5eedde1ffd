"""Jobs over the message rows stored in landed Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landgate.operators import manifest as mf
from landgate.operators import messages as m
from landgate.operators import states
from landgate.plans.pipeline import run_named_stages
from landgate.session import MAX_BROADCAST_FILES, bounded_broadcast, work_dir
from landgate.sources.sinks import write_parquet
from landgate.sources.tables import Landing


def clean_communications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored message row, normalised."""
    return m.clean_communications(Landing(spark, tables_dir).communications)


def dedupe_communications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct message row with its number of copies."""
    return m.dedupe_communications(Landing(spark, tables_dir).communications)


def latest_state_per_communication(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of every message."""
    return m.latest_state_per_communication(Landing(spark, tables_dir).communications)


def files_with_entity(t: Landing) -> DataFrame:
    """``(file_id, flow_id, entity, contract_id, updated_at)``, one row per listed file.

    One row per landed object, so far smaller than the rows stored in the
    objects; it is broadcast to joins with message rows after a size check.
    """
    flows = t.flows.select("flow_id", "entity", "contract_id")
    files = mf.distinct_listing(t.landed_files).select("file_id", "flow_id", "updated_at").join(flows, "flow_id")
    return bounded_broadcast(files, MAX_BROADCAST_FILES)


def named_stage_results(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the messages' latest states in named stages; how many rows and which columns each stage left."""
    table = f"{out_dir or work_dir(spark, 'stages')}/table"

    def load(states: DataFrame) -> DataFrame:
        write_parquet(states, table)
        return spark.read.parquet(table)

    results = run_named_stages([
        ("extract", lambda: Landing(spark, tables_dir).communications), ("clean", m.clean_communications),
        ("latest", lambda rows: m.latest_state(rows).select(*m.LATEST_STATE_COLUMNS)), ("load", load)])
    rows = [(name, i, df.count(), sorted(df.columns)) for i, (name, df) in enumerate(results.items(), 1)]
    return spark.createDataFrame(rows, "stage string, position int, n_rows long, columns array<string>")


def late_rows(spark: SparkSession, tables_dir: str, threshold_hours: float = 48.0) -> DataFrame:
    """Rows per flow and landing day, and how many arrived late."""
    t = Landing(spark, tables_dir)
    return m.late_rows(t.communications, files_with_entity(t).select("file_id", "entity", "updated_at"), threshold_hours)


def read_rate_by_channel_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of messages read, by channel and first-send day."""
    return m.read_rate_by_channel_day(Landing(spark, tables_dir).communications)


def top_recipients(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The users who receive the most distinct messages."""
    return m.top_recipients(Landing(spark, tables_dir).communications, k)


def user_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, messages, reads and channels per user and day."""
    return m.user_daily_activity(Landing(spark, tables_dir).communications)


def time_to_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours from first send to first read per channel."""
    return m.time_to_read(Landing(spark, tables_dir).communications)


def approx_distinct_users_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct recipients per day of event time."""
    return m.approx_distinct_users_daily(Landing(spark, tables_dir).communications)


def approx_heavy_recipients(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Users who receive more than ``share`` of all message rows."""
    return m.approx_heavy_recipients(Landing(spark, tables_dir).communications, share)


def _contract_rows(t: Landing, contract_id: int) -> DataFrame:
    files = files_with_entity(t).where(F.col("contract_id") == contract_id).select("file_id", "entity")
    return t.communications.join(files, "file_id")


def flatten_recipients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nested recipients and tags of version-2 messages as plain columns."""
    return m.flatten_recipients(_contract_rows(Landing(spark, tables_dir), 2))


def tag_counts_by_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag occurrences per version-2 flow, recipient country and tag."""
    return m.tag_counts(_contract_rows(Landing(spark, tables_dir), 2))


def row_quality_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write clean and quarantined message rows; return the quarantined ones.

    Both outputs are written under ``out_dir`` (a fresh folder in the shared
    checkpoint folder by default) as ``clean`` and ``quarantined``.
    """
    clean, quarantined = m.split_by_quality(Landing(spark, tables_dir).communications)
    out_dir = out_dir or work_dir(spark, "row-quality")
    clean.write.mode("overwrite").parquet(f"{out_dir}/clean")
    quarantined.write.mode("overwrite").parquet(f"{out_dir}/quarantined")
    return spark.read.parquet(f"{out_dir}/quarantined")


def message_state_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every state each message was in, from when to when."""
    return states.state_periods(Landing(spark, tables_dir).communications)


def states_at_day_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages in each state at the end of each day."""
    return states.states_at_day_end(message_state_history(spark, tables_dir))


def merge_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages whose rows in one landing disagree on the state at the same moment."""
    t = Landing(spark, tables_dir)
    return states.merge_key_conflicts(t.communications, files_with_entity(t))
