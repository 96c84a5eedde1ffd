"""Message analytics over the rows stored in landed Parquet files.

Raw rows are dirty: padded or null user ids, states in many spellings, days in
several formats, channels in mixed case, exact repeats, and one shared user
holding a large share of all rows. Every per-user or per-message aggregate
here is a ``groupBy`` with map-side partial aggregation, so a hot key is
combined inside each task before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landgate.functions.text import (
    KNOWN_CHANNELS, canonical_estado, clean_channel, clean_user_id, parse_fecha, state_rank,
    trim_blanks_and_tabs,
)
from landgate.functions.times import hours_between, utc_date
from landgate.session import task_count

MESSAGE_COLUMNS = ["comm_id", "file_id", "user_id", "fecha", "estado", "channel", "subject", "recipient",
                   "tags", "event_at"]
# Whole message rows that one task compares: a few hundred megabytes.
ROWS_PER_TASK = 500_000
LATEST_STATE_COLUMNS = ["comm_id", "estado", "event_at", "file_id", "user_id", "channel"]


def clean_communications(comm: DataFrame) -> DataFrame:
    """Normalised message rows: ids trimmed, canonical state, parsed day, channel, subject."""
    day = parse_fecha(F.col("fecha"))
    return comm.select(
        "comm_id", "file_id", clean_user_id(F.col("user_id")).alias("user_id"),
        canonical_estado(F.col("estado")).alias("estado"), day.alias("fecha_day"), day.isNotNull().alias("fecha_ok"),
        clean_channel(F.col("channel")).alias("channel"), trim_blanks_and_tabs(F.col("subject")).alias("subject"),
        "event_at",
    )


def cleaned_core(comm: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The cleaned columns most analytics need (plus ``keep``), without parsing days or subjects."""
    return comm.select(*keep, "comm_id", "file_id", clean_user_id(F.col("user_id")).alias("user_id"),
                       canonical_estado(F.col("estado")).alias("estado"),
                       clean_channel(F.col("channel")).alias("channel"), "event_at")


def dedupe_communications(comm: DataFrame) -> DataFrame:
    """One row per distinct message row, with how many times it occurred.

    Nearly all rows are distinct, so a task holds about as many as it reads: the tasks grow in number with the rows.
    """
    tasks = max(task_count(comm.sparkSession), -(-comm.count() // ROWS_PER_TASK))
    return comm.repartition(tasks, *MESSAGE_COLUMNS).groupBy(*MESSAGE_COLUMNS).agg(F.count("*").alias("n_copies"))


def latest_order() -> Column:
    """Ordering of a message's rows: event time (null lowest), state rank, file id."""
    return F.struct(F.col("event_at").isNotNull(), F.col("event_at"), state_rank(F.col("estado")), F.col("file_id"))


def latest_state_agg(prefix: str = "") -> list[Column]:
    """Aggregates giving a message's latest row, to use after ``groupBy(comm_id)``."""
    chosen = F.max(F.struct(latest_order().alias("o"), F.struct("estado", "event_at", "file_id", "user_id", "channel")
                            .alias("v"))).alias(prefix + "_latest")
    return [chosen, F.min("user_id").alias(prefix + "_min_user")]


def latest_state_columns(prefix: str = "") -> list[Column]:
    """State columns from the aggregates of ``latest_state_agg``."""
    v = F.col(prefix + "_latest.v")
    return [v["estado"].alias("estado"), v["event_at"].alias("event_at"), v["file_id"].alias("file_id"),
            F.coalesce(v["user_id"], F.col(prefix + "_min_user")).alias("user_id"), v["channel"].alias("channel")]


def latest_state(cleaned: DataFrame, keys: tuple[str, ...] = ("comm_id",)) -> DataFrame:
    """Each message's latest row; the user falls back to the least user id seen."""
    return (cleaned.groupBy(*keys).agg(*latest_state_agg())
            .select(*keys, *latest_state_columns()))


def latest_state_per_communication(comm: DataFrame) -> DataFrame:
    """Current state of every message from the raw rows."""
    return latest_state(cleaned_core(comm)).select(*LATEST_STATE_COLUMNS)


def late_rows(comm: DataFrame, files: DataFrame, threshold_hours: float = 48.0) -> DataFrame:
    """Rows per flow and landing day, and how many arrived more than ``threshold_hours`` late.

    ``files`` holds ``(file_id, entity, updated_at)``, one row per file.
    """
    joined = comm.select("file_id", "event_at").join(files, "file_id")
    late = hours_between(F.col("updated_at"), F.col("event_at"))
    return (joined.groupBy("entity", utc_date(F.col("updated_at")).alias("landing_day"))
            .agg(F.count("*").alias("n_rows"), F.count_if(late > threshold_hours).alias("n_late"),
                 F.max(late).alias("max_lateness_hours")))


def read_rate_by_channel_day(comm: DataFrame) -> DataFrame:
    """Share of messages read, by channel and day first sent."""
    per_msg = (cleaned_core(comm).groupBy("comm_id")
               .agg(F.min("event_at").alias("_first"), *latest_state_agg())
               .where(F.col("_first").isNotNull())
               .select(utc_date(F.col("_first")).alias("day"), *latest_state_columns()))
    return (per_msg.groupBy("channel", "day")
            .agg(F.count("*").alias("n_messages"), F.count_if(F.col("estado") == "Leído").alias("n_read"),
                 F.count_if(F.col("estado") == "Rebotado").alias("n_bounced"))
            .withColumn("read_rate", F.col("n_read") / F.col("n_messages")))


def top_recipients(comm: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users receiving the most distinct messages (ties by user id)."""
    users = (comm.select(clean_user_id(F.col("user_id")).alias("user_id"), "comm_id")
             .where(F.col("user_id").isNotNull())
             .distinct()
             .groupBy("user_id").agg(F.count("*").alias("n_messages")))
    top = users.orderBy(F.col("n_messages").desc(), F.col("user_id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("n_messages").desc(), F.col("user_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "user_id", "n_messages")


def user_daily_activity(comm: DataFrame) -> DataFrame:
    """Rows, messages, read messages and channels per user and day.

    Two aggregation steps: per (user, day, message) first, which spreads a hot
    user over many keys, then per (user, day) over the much smaller result.
    """
    rows = (cleaned_core(comm).where(F.col("user_id").isNotNull() & F.col("event_at").isNotNull())
            .withColumn("day", utc_date(F.col("event_at"))))
    per_msg = rows.groupBy("user_id", "day", "comm_id").agg(
        F.count("*").alias("n"), F.max(F.col("estado") == "Leído").alias("read"),
        F.array_sort(F.collect_set("channel")).alias("ch"))
    return per_msg.groupBy("user_id", "day").agg(
        F.sum("n").alias("n_rows"), F.count("*").alias("n_messages"), F.count_if("read").alias("n_read"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("ch")))).alias("channels"))


def time_to_read(comm: DataFrame) -> DataFrame:
    """Hours from first send to first read, per channel of the message's latest state."""
    cleaned = cleaned_core(comm)
    per_msg = cleaned.groupBy("comm_id").agg(
        F.min(F.when((F.col("estado") == "Enviado"), F.col("event_at"))).alias("sent"), *latest_state_agg())
    sent = per_msg.where(F.col("sent").isNotNull()).select("comm_id", "sent", F.col("_latest.v.channel").alias("channel"))
    reads = cleaned.where((F.col("estado") == "Leído") & F.col("event_at").isNotNull()).select("comm_id", "event_at")
    first_read = (reads.join(sent, "comm_id").where(F.col("event_at") >= F.col("sent"))
                  .groupBy("comm_id", "channel", "sent").agg(F.min("event_at").alias("read")))
    hours = hours_between(F.col("read"), F.col("sent"))
    return first_read.groupBy("channel").agg(F.count("*").alias("n_read"), F.avg(hours).alias("mean_hours"),
                                             F.max(hours).alias("max_hours"))


def approx_distinct_users_daily(comm: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Distinct users per UTC day from mergeable HLL sketches (exact for small counts)."""
    rows = (comm.select(clean_user_id(F.col("user_id")).alias("user_id"), "event_at")
            .where(F.col("event_at").isNotNull() & F.col("user_id").isNotNull()))
    return (rows.groupBy(utc_date(F.col("event_at")).alias("day"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k)).cast("double").alias("approx_users"),
                 F.count("*").alias("n_rows")))


def approx_heavy_recipients(comm: DataFrame, share: float = 0.01) -> DataFrame:
    """Users holding more than ``share`` of all rows with a user.

    Counts come from one grouped aggregation with map-side combining, so they
    are exact (well inside any count-error bound). The total is a scalar
    subquery of partial counts, so no step gathers all users in one task.
    """
    rows = comm.select(clean_user_id(F.col("user_id")).alias("user_id")).where(F.col("user_id").isNotNull())
    users = rows.groupBy("user_id").agg(F.count("*").alias("n"))
    total = rows.agg(F.count("*")).scalar()
    return (users.where(F.col("n") > F.lit(share) * total)
            .select("user_id", F.col("n").cast("double").alias("approx_rows")))


def flatten_recipients(rows: DataFrame) -> DataFrame:
    """One row per message row and tag, with the recipient's fields as plain columns."""
    return rows.select(
        "comm_id", "file_id", F.col("recipient.name").alias("recipient_name"),
        F.col("recipient.address.country").alias("country"), F.col("recipient.address.postal").alias("postal"),
        F.posexplode_outer("tags").alias("tag_pos", "tag"),
    ).select("comm_id", "file_id", "recipient_name", "country", "postal", "tag", F.col("tag_pos").cast("int"))


def tag_counts(rows: DataFrame) -> DataFrame:
    """Tag occurrences and distinct messages per entity, recipient country and tag."""
    return (rows.select("entity", "comm_id", F.col("recipient.address.country").alias("country"),
                        F.explode("tags").alias("tag"))
            .groupBy("entity", "country", "tag")
            .agg(F.count("*").alias("n_tags"), F.count_distinct("comm_id").alias("n_messages")))


def quality_problems(user_id: Column, fecha_ok: Column, estado: Column, event_at: Column, channel: Column) -> Column:
    """Rules a cleaned row breaks, in rule order."""
    return F.filter(F.array(
        F.when(user_id.isNull(), F.lit("no_user")),
        F.when(~fecha_ok, F.lit("bad_fecha")),
        F.when(estado.isNull(), F.lit("unknown_estado")),
        F.when(event_at.isNull(), F.lit("no_event_time")),
        F.when(~F.coalesce(channel.isin(KNOWN_CHANNELS), F.lit(False)), F.lit("unknown_channel")),
    ), lambda p: p.isNotNull())


def split_by_quality(comm: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows).

    Clean rows carry the cleaned columns; quarantined rows keep the raw
    comm_id, file_id, user_id, fecha and estado with every rule they break.
    Both come from one pass: the checked frame is split by a filter.
    """
    checked = comm.withColumn("_problems", quality_problems(
        clean_user_id(F.col("user_id")), parse_fecha(F.col("fecha")).isNotNull(), canonical_estado(F.col("estado")),
        F.col("event_at"), clean_channel(F.col("channel"))))
    clean = clean_communications(checked.where(F.size("_problems") == 0))
    quarantined = (checked.where(F.size("_problems") > 0)
                   .select("comm_id", "file_id", "user_id", "fecha", "estado", F.col("_problems").alias("problems")))
    return clean, quarantined
