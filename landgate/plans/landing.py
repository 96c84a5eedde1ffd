"""Jobs about landed files: manifest, filters, schema checks and verdicts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landgate.functions.csv_fields import separator, strip_cr
from landgate.functions.times import utc_date
from landgate.operators import manifest as mf
from landgate.operators import schema as sc
from landgate.operators import validation as va
from landgate.operators.by_header import read_by_header
from landgate.session import MAX_BROADCAST_FILES, bounded_broadcast, materialize, work_dir
from landgate.sources.tables import Landing, read_table

DEFAULT_AS_OF = dt.date(2026, 12, 31)
KNOWN_TRIGGERS = ["batch", "available_now", "processing_time_60s"]


class LandingZone:
    """Shared building blocks of the validation jobs, built lazily from the tables."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.t = Landing(spark, tables_dir)
        self._seps: list[str] | None = None

    @property
    def flows(self) -> DataFrame:
        return self.t.flows

    def manifest(self) -> DataFrame:
        return mf.file_manifest(self.t.landed_files, self.t.flows)

    def selected(self) -> DataFrame:
        return mf.select_files(self.manifest())

    def candidates(self, fmt: str, selected: DataFrame | None = None) -> DataFrame:
        """Selected files of flows in format ``fmt`` with their contract and entity."""
        flows = self.t.flows.where(F.col("source_format") == fmt).select("flow_id", "contract_id", "entity")
        return (selected if selected is not None else self.selected()).join(flows, "flow_id")

    def readable_files(self, files: DataFrame) -> DataFrame:
        """Files of ``files`` whose footer declares a schema, with their contract."""
        ids = self.t.file_columns.select("file_id").distinct()
        return files.select("file_id", "contract_id").join(ids, "file_id", "left_semi")

    def parquet_verdicts(self, selected: DataFrame | None = None) -> DataFrame:
        cands = self.candidates("parquet", selected)
        readable = self.readable_files(cands)
        diffs = sc.nested_schema_diff(self.t.file_columns, readable, self.t.contract_fields)
        return va.validate_parquet(cands.select("file_id", "flow_id", "path"), readable, diffs)

    def csv_records(self, csv_files: DataFrame) -> DataFrame:
        # One row per file: computed once, and sent to the lines where its size allows, so that
        # the lines of a huge file are not gathered for the join.
        seps = materialize(va.csv_file_separators(csv_files.select("file_id", "flow_id"), self.t.flows))
        seps = bounded_broadcast(seps, MAX_BROADCAST_FILES)
        return va.parsed_csv_records(seps, self.t.csv_lines, self.declared_separators())

    def declared_separators(self) -> list[str]:
        """Distinct one-character separators the flows declare (a few rows of configuration)."""
        if self._seps is None:
            rows = self.t.flows.select(separator(F.col("read_options")).alias("sep")).distinct().collect()
            self._seps = sorted(r["sep"] for r in rows if r["sep"] is not None and len(r["sep"]) == 1)
        return self._seps

    def csv_verdicts(self, selected: DataFrame | None = None) -> DataFrame:
        cands = self.candidates("csv", selected)
        structure = va.csv_structure(self.csv_records(cands))
        return va.validate_csv(cands.select("file_id", "flow_id", "path"), structure)

    def all_verdicts(self, selected: DataFrame | None = None) -> DataFrame:
        """Verdicts of both formats with format and entity."""
        p = self.parquet_verdicts(selected).withColumn("format", F.lit("parquet")).drop("n_diffs")
        c = self.csv_verdicts(selected).withColumn("format", F.lit("csv")).drop("n_malformed")
        entities = self.t.flows.select("flow_id", "entity")
        return p.unionByName(c).join(entities, "flow_id")


def file_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed object once, with flow, relative path, size and modification time."""
    return LandingZone(spark, tables_dir).manifest()


def select_files(spark: SparkSession, tables_dir: str, predicate=None) -> DataFrame:
    """Manifest files a predicate accepts, without markers or directory placeholders."""
    out = mf.select_files(LandingZone(spark, tables_dir).manifest(), predicate)
    return out.select("file_id", "flow_id", "path", "size", "modified_at")


def recent_files(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Files landed on or after each flow's recency window before ``as_of``."""
    lz = LandingZone(spark, tables_dir)
    out = mf.recent_files(lz.selected(), lz.flows, as_of)
    return out.select("file_id", "flow_id", "path", "modified_at", "cutoff_date")


def check_extension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pass or wrong_extension for each selected file, from its name and its flow's format."""
    lz = LandingZone(spark, tables_dir)
    return mf.check_extension(lz.selected(), lz.flows)


def relanded_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects written more than once under one uri, and their current generation."""
    return mf.relanded_files(Landing(spark, tables_dir).landed_files)


def listing_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects the storage listing returned more than once."""
    return mf.listing_duplicates(Landing(spark, tables_dir).landed_files)


def landing_volume_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects, data files, markers and bytes landed per flow and UTC day."""
    t = Landing(spark, tables_dir)
    return mf.landing_volume_daily(t.landed_files, t.flows)


def _readable_parquet(lz: LandingZone) -> DataFrame:
    """Readable files of Parquet flows with their contract (any name, markers excluded)."""
    return lz.readable_files(lz.candidates("parquet", mf.distinct_listing(lz.t.landed_files)
                                           .select("file_id", "flow_id", F.col("uri").alias("path"))))


def schema_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level columns each readable Parquet file lacks, adds or retypes."""
    lz = LandingZone(spark, tables_dir)
    return sc.schema_diff(lz.t.file_columns, _readable_parquet(lz), lz.t.contract_fields)


def nested_schema_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schema differences at every nesting level, named by field path."""
    lz = LandingZone(spark, tables_dir)
    return sc.nested_schema_diff(lz.t.file_columns, _readable_parquet(lz), lz.t.contract_fields)


def contract_field_conformance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each contract field, how many readable files carry it exactly as declared."""
    lz = LandingZone(spark, tables_dir)
    return sc.contract_field_conformance(lz.t.file_columns, _readable_parquet(lz), lz.t.contract_fields)


def schema_drift_by_flow_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files differing from their contract per flow, landing day and kind of difference."""
    lz = LandingZone(spark, tables_dir)
    diffs = sc.nested_schema_diff(lz.t.file_columns, _readable_parquet(lz), lz.t.contract_fields)
    files = (mf.distinct_listing(lz.t.landed_files)
             .select("file_id", "flow_id", utc_date(F.col("updated_at")).alias("day")))
    entities = lz.flows.select("flow_id", "entity")
    return (diffs.join(files, "file_id").join(entities, "flow_id")
            .groupBy("entity", "day", "kind")
            .agg(F.count_distinct("file_id").alias("n_files"), F.count("*").alias("n_diffs"),
                 F.sort_array(F.collect_set("field")).alias("fields")))


def validate_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One verdict per selected file of a Parquet flow."""
    return LandingZone(spark, tables_dir).parquet_verdicts()


def csv_structure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and malformed records per landed CSV file."""
    lz = LandingZone(spark, tables_dir)
    return va.csv_structure(lz.csv_records(lz.candidates("csv")))


def csv_bad_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every malformed CSV record with its first problem."""
    lz = LandingZone(spark, tables_dir)
    return va.csv_bad_rows(lz.csv_records(lz.candidates("csv")))


def validate_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One verdict per selected file of a CSV flow."""
    return LandingZone(spark, tables_dir).csv_verdicts()


def classify_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each rejected file's format, reason and report message."""
    lz = LandingZone(spark, tables_dir)
    return va.classify_failures(lz.parquet_verdicts(), lz.csv_verdicts())


def validation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected files grouped by entity and report message."""
    lz = LandingZone(spark, tables_dir)
    return va.validation_summary(lz.all_verdicts().where(~F.col("valid")))


def rows_in_rejected_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per flow: rejected files, the message rows and CSV records they hold, files by reason."""
    lz = LandingZone(spark, tables_dir)
    rejected = lz.all_verdicts().where(~F.col("valid")).select("file_id", "entity", "reason")
    rows = lz.t.communications.groupBy("file_id").agg(F.count("*").alias("n_rows"))
    records = (lz.t.csv_lines.where((F.col("line_no") > 1) & (strip_cr(F.col("line")) != ""))
               .groupBy("file_id").agg(F.count("*").alias("n_csv_records")))
    per_file = materialize(rejected.join(rows, "file_id", "left").join(records, "file_id", "left"))
    by_reason = (per_file.groupBy("entity", "reason").agg(F.count("*").alias("n"))
                 .groupBy("entity").agg(F.map_from_entries(F.collect_list(F.struct("reason", "n"))).alias("by_reason")))
    totals = per_file.groupBy("entity").agg(
        F.count("*").alias("n_files"),
        F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"),
        F.coalesce(F.sum("n_csv_records"), F.lit(0)).alias("n_csv_records"),
    )
    return totals.join(by_reason, "entity")


def flow_config_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each flow's declared configuration checked against what lands for it."""
    lz = LandingZone(spark, tables_dir)
    flows = lz.flows
    selected = lz.selected()
    n_files = selected.groupBy("flow_id").agg(F.count("*").alias("n_files"))
    header = (lz.t.csv_lines.where(F.col("line_no") == 1)
              .select("file_id", F.regexp_replace(strip_cr(F.col("line")), "^\ufeff", "").alias("header")))
    csv_flows = flows.where(F.col("source_format") == "csv").select("flow_id", separator(F.col("read_options")).alias("sep"))
    sep_seen = (selected.select("file_id", "flow_id").join(header, "file_id").join(csv_flows, "flow_id")
                .groupBy("flow_id").agg(F.max(F.col("header").contains(F.col("sep"))).alias("sep_seen")))
    out = flows.join(n_files, "flow_id", "left").join(sep_seen, "flow_id", "left")
    problems = F.filter(F.array(
        F.when(F.col("error_path").isNull(), F.lit("no_error_path")),
        F.when(F.coalesce(F.col("n_files"), F.lit(0)) == 0, F.lit("no_files")),
        F.when((F.col("source_format") == "csv") & (F.col("sep_seen") == F.lit(False)), F.lit("separator_mismatch")),
        F.when(~F.col("trigger").isin(KNOWN_TRIGGERS), F.lit("unknown_trigger")),
    ), lambda p: p.isNotNull())
    return out.select("entity", F.coalesce(F.col("n_files"), F.lit(0)).alias("n_files"),
                      problems.alias("problems"), (F.size(problems) == 0).alias("ok"))


def quarantine_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each rejected file would be moved: its flow's error folder plus its relative path.

    The plan is what ``quarantine_files`` carries out; it needs no storage
    access, so it can be reviewed before any file moves. Files of flows
    without an error folder get a null destination.
    """
    from landgate.operators.quarantine import plan_moves

    lz = LandingZone(spark, tables_dir)
    rejected = (lz.all_verdicts().where(~F.col("valid")).select("file_id", "flow_id", "entity", "reason")
                .join(lz.manifest().select("file_id", "path", "rel_path"), "file_id")
                .join(lz.flows.select("flow_id", "error_path"), "flow_id"))
    rejected = materialize(rejected)
    return plan_moves(rejected).join(rejected.select("file_id", "entity", "reason"), "file_id").select(
        "file_id", "entity", "reason", "path", "destination")


def rejection_rate_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per flow and UTC landing day: files judged, files rejected, rejection rate and rejections by reason.

    Verdicts of both formats over the selected files, so a flow whose files
    start failing shows up on the day it happens.
    """
    lz = LandingZone(spark, tables_dir)
    verdicts = lz.all_verdicts().join(lz.manifest().select("file_id", "modified_at"), "file_id")
    per_file = materialize(verdicts.select("entity", utc_date(F.col("modified_at")).alias("day"), "valid", "reason"))
    by_reason = (per_file.where(~F.col("valid")).groupBy("entity", "day", "reason").agg(F.count("*").alias("n"))
                 .groupBy("entity", "day").agg(F.map_from_entries(F.collect_list(F.struct("reason", "n")))
                                               .alias("by_reason")))
    totals = per_file.groupBy("entity", "day").agg(
        F.count("*").alias("n_files"), F.count_if(~F.col("valid")).alias("n_rejected"))
    out = totals.join(by_reason, ["entity", "day"], "left")
    return out.select("entity", "day", "n_files", "n_rejected",
                      (F.col("n_rejected") / F.col("n_files")).alias("rejection_rate"),
                      F.coalesce("by_reason", F.create_map().cast("map<string,bigint>")).alias("by_reason"))


def csv_header_conformance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header names and their order against the contract, for landed and partner CSV files."""
    lz = LandingZone(spark, tables_dir)
    flows = lz.flows.where("source_format = 'csv'").select(
        "flow_id", "entity", "contract_id", separator(F.col("read_options")).alias("sep"))
    partner = read_table(spark, tables_dir, "partner_files").select("file_id", "flow_id")
    files = lz.selected().select("file_id", "flow_id").unionByName(partner).join(flows, "flow_id")
    first = [df.where("line_no = 1").select("file_id", "line")
             for df in (lz.t.csv_lines, read_table(spark, tables_dir, "partner_lines"))]
    names = F.transform(F.array_sort(F.collect_list(F.struct("ordinal", F.col("path")[0].alias("name")))), lambda f: f["name"])
    contracts = lz.t.contract_fields.where(F.size("path") == 1).groupBy("contract_id").agg(names.alias("names"))
    return va.header_conformance(files, first[0].unionByName(first[1]), contracts)


def ingest_csv_by_header(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed receipts of the partner files, each read by its own header; refused files go to ``<out_dir>/refused``."""
    lz = LandingZone(spark, tables_dir)
    seps = lz.flows.select("flow_id", separator(F.col("read_options")).alias("sep"))
    files = read_table(spark, tables_dir, "partner_files").join(seps, "flow_id").select("file_id", "sep")
    read = read_by_header(files, read_table(spark, tables_dir, "partner_lines"), lz.declared_separators())
    read.refused.write.parquet(f"{out_dir or work_dir(spark, 'partners')}/refused")
    return read.rows
