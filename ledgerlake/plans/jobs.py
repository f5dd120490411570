"""The batch jobs: Bronze -> Silver, quality report and gate, Silver -> Gold.

Each job writes whole tables and returns a DataFrame read back from what it
wrote, so callers never recompute the plan and see exactly the stored rows.
Counts are computed by aggregates, not accumulators, so they stay exact when
tasks or stages are retried after an executor is lost.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.casts import epoch_seconds_to_timestamp, lenient_long
from ledgerlake.operators.dedup import priority_dedup
from ledgerlake.operators.flagging import flag_transactions, raw_flag_counts, select_raw_fields
from ledgerlake.operators.gold import risk_by_region, top_receivers
from ledgerlake.operators.quality import MIN_CONFORMITY, quality_by_source_file, quality_report, with_gate
from ledgerlake.operators.upsert import silver_upsert, upsert_change_summary
from ledgerlake.operators.withdrawal import valid_records, withdrawal_changes
from ledgerlake.plans.workspace import cut_lineage
from ledgerlake.schema import REPORT_COLUMNS, REPORT_SCHEMA, SILVER_COLUMNS
from ledgerlake.sources.objects import DEFAULT_MEMBER, bronze_object_validation, bronze_records, raw_line_count
from ledgerlake.sources.tables import overwrite_json, overwrite_parquet, read_json, read_parquet
from ledgerlake.sources.versions import read_table, replace_parts, replace_table

_LOG = logging.getLogger(__name__)

# Event week of rows without a timestamp; no real week is that early.
_NO_WEEK = -(2**31)


class EmptyInputError(ValueError):
    """The raw input holds no records; nothing was written."""


class QualityGateError(ValueError):
    """Overall conformity is below the threshold; Gold was not published."""

    def __init__(self, conformity: float | None, threshold: float, report: DataFrame):
        shown = "NULL" if conformity is None else f"{conformity:.2f}%"
        super().__init__(f"quality gate failed: overall conformity {shown} is below {threshold}%")
        self.conformity = conformity
        self.threshold = threshold
        self.report = report


@dataclass(frozen=True)
class IngestResult:
    """What an ingest wrote: the Silver table (read back) and its counts."""

    silver: DataFrame
    raw_rows: int
    flagged_amount: int
    flagged_risk_score: int
    flagged_region: int
    clean_rows: int

    @property
    def duplicates_removed(self) -> int:
        return self.raw_rows - self.clean_rows


def bronze_to_silver(raw: DataFrame, silver_path: str) -> IngestResult:
    """Ingest raw records into Silver: check, type, flag, de-duplicate, replace.

    Fields are read by name (order free, extras ignored, a missing one fails
    analysis). Raw and flag counts come from one pruned aggregate before any
    write; an input without records raises :class:`EmptyInputError`.
    """
    fields = select_raw_fields(raw)
    counts = raw_flag_counts(fields).first()
    if counts is None or counts["raw_rows"] == 0:
        raise EmptyInputError("raw input has no records; Silver was not written")
    silver = replace_table(priority_dedup(flag_transactions(fields)), silver_path)
    return IngestResult(
        silver=silver,
        raw_rows=int(counts["raw_rows"]),
        flagged_amount=int(counts["flagged_amount"]),
        flagged_risk_score=int(counts["flagged_risk_score"]),
        flagged_region=int(counts["flagged_region"]),
        clean_rows=silver.count(),
    )


def save_report(report: DataFrame, report_path: str, generated_at: str | None = None) -> DataFrame:
    """Save a one-row report as one JSON object (NULLs kept) with its generation time.

    ``generated_at`` defaults to the current UTC time in ISO format. Returns the
    report read back from the saved file, without ``generated_at``.
    """
    stamp = generated_at or datetime.now(timezone.utc).isoformat()
    overwrite_json(report.withColumn("generated_at", F.lit(stamp)), report_path)
    saved = read_json(report.sparkSession, report_path, REPORT_SCHEMA)
    return saved.select(*REPORT_COLUMNS, "passed")


def report_and_gate(
    silver: DataFrame,
    raw_rows: int | None,
    report_path: str,
    threshold: float = MIN_CONFORMITY,
    generated_at: str | None = None,
) -> DataFrame:
    """Measure Silver, save the report, then pass or raise :class:`QualityGateError`.

    The report is saved before the gate decides, so a failed run still leaves it.
    """
    report = with_gate(quality_report(silver, raw_rows), threshold)
    saved = save_report(report, report_path, generated_at)
    verdict = saved.select("passed", "conformity_overall").first()
    if verdict is None or not verdict["passed"]:
        conformity = None if verdict is None else verdict["conformity_overall"]
        raise QualityGateError(conformity, threshold, saved)
    return saved


def publish_risk_by_region(silver: DataFrame, gold_path: str) -> DataFrame:
    """Replace the Gold risk-by-region table; return its rows, highest first."""
    stored = replace_table(risk_by_region(silver), gold_path)
    # Files keep no row order: sort again after reading.
    return stored.orderBy(F.col("avg_risk_score").desc_nulls_last(), F.col("location_region").asc_nulls_last())


def publish_top_receivers(silver: DataFrame, gold_path: str, k: int = 3) -> DataFrame:
    """Replace the Gold top-receivers table; return its rows in rank order."""
    stored = replace_table(top_receivers(silver, k), gold_path)
    return stored.orderBy(F.col("amount").desc_nulls_last(), F.col("receiving_address").asc_nulls_last())


@dataclass(frozen=True)
class RunPaths:
    """Where a gated run writes its four outputs."""

    silver: str
    report: str
    risk_by_region: str
    top_receivers: str


def gated_run(raw: DataFrame, paths: RunPaths, threshold: float = MIN_CONFORMITY) -> DataFrame:
    """Raw records -> Silver -> report and gate -> both Gold tables on a pass.

    On a failed gate Silver and the report are new, earlier Gold tables are left
    untouched, and :class:`QualityGateError` is raised. Returns the report row.
    """
    ingest = bronze_to_silver(raw, paths.silver)
    report = report_and_gate(ingest.silver, ingest.raw_rows, paths.report, threshold)
    publish_risk_by_region(ingest.silver, paths.risk_by_region)
    publish_top_receivers(ingest.silver, paths.top_receivers)
    return report


@dataclass(frozen=True)
class ObjectIngestResult:
    """An ingest from landed objects: the Silver result and the archives skipped."""

    ingest: IngestResult
    skipped_archives: DataFrame


def bronze_objects_to_silver(
    objects: DataFrame, staging_path: str, silver_path: str, member: str = DEFAULT_MEMBER
) -> ObjectIngestResult:
    """Build Silver straight from landed CSV and ZIP objects.

    The objects are parsed once into a raw-records table at ``staging_path``
    (so the Python parse is not repeated by the count and the write, and a
    lost executor re-reads Parquet instead of re-parsing); that table then
    goes through :func:`bronze_to_silver`. Archives lacking ``member`` are
    skipped and logged by name. An object with records but without one of the
    raw fields is an error that names it, and no records at all raises
    :class:`EmptyInputError`; both before anything is written.
    """
    broken = bronze_object_validation(objects, member).where("records > 0 and size(missing_columns) > 0")
    if names := [r.path for r in broken.select("path").toLocalIterator()]:
        raise ValueError(f"objects without all raw fields: {', '.join(names)}")
    scanned = bronze_records(objects, member)
    if scanned.records.isEmpty():
        raise EmptyInputError("the landed objects hold no records")
    for row in scanned.skipped.toLocalIterator():
        _LOG.warning("skipped %s: it has no member %s", row.path, member)
    overwrite_parquet(scanned.records, staging_path)
    ingest = bronze_to_silver(read_parquet(objects.sparkSession, staging_path), silver_path)
    return ObjectIngestResult(ingest=ingest, skipped_archives=scanned.skipped)


def _event_week(timestamp: Column) -> Column:
    """Week of a timestamp; those that are NULL share a week of their own."""
    return F.coalesce(F.floor(F.unix_seconds(timestamp) / F.lit(7 * 86400)).cast("int"), F.lit(_NO_WEEK))


def _by_week(silver: DataFrame) -> DataFrame:
    """Silver rows with the week of their timestamp."""
    return silver.select(*SILVER_COLUMNS, _event_week(F.col("timestamp")).alias("event_week"))


def store_silver_by_week(silver: DataFrame, silver_path: str) -> DataFrame:
    """Replace the table at ``silver_path`` with ``silver``, one part per event week."""
    return replace_parts(_by_week(silver), silver_path, "event_week", keep_others=False)


def _touched_weeks(silver_path: str, new_flagged: DataFrame) -> DataFrame:
    """Stored Silver rows of the event weeks that new records fall into."""
    weeks = _by_week(new_flagged).select("event_week").distinct().collect()  # as many as the calendar has, at most
    return read_table(new_flagged.sparkSession, silver_path, [r.event_week for r in weeks])


def merge_into_silver(silver_path: str, new_flagged: DataFrame) -> DataFrame:
    """Merge ``new_flagged`` (with ``received_at``) into the table at ``silver_path``.

    The table is one that :func:`store_silver_by_week` wrote. A key's timestamp
    fixes its week, so only the weeks of new records are read and written anew;
    the files of all others stay. All weeks change at once: readers see the table
    before or after the merge, also if it stops on the way. Merging the same
    records again changes nothing.
    """
    merged = silver_upsert(_touched_weeks(silver_path, new_flagged), new_flagged)
    return replace_parts(_by_week(merged), silver_path, "event_week")


def landing_update_run(
    objects: DataFrame,
    paths: RunPaths,
    staging_path: str,
    member: str = DEFAULT_MEMBER,
    threshold: float = MIN_CONFORMITY,
) -> DataFrame:
    """Merge newly landed objects into Silver, report, gate, and publish Gold.

    Invalid objects are logged with their fault and left out; if no other holds
    a record, :class:`EmptyInputError` is raised before any write. A record's
    arrival is its object's ``modified_at``. The report is saved before the gate
    decides; a failed gate raises :class:`QualityGateError` and leaves both Gold
    tables as they were. Returns one row: objects, rejected paths, records
    read, keys inserted, and the merged table's measures.
    """
    spark = objects.sparkSession
    checks = bronze_object_validation(objects, member)
    bad = checks.where(~F.col("valid")).orderBy("path").collect()  # one short row per faulty object
    for row in bad:
        fault = (
            f"it has no member {member}" if row.member_found is False
            else f"it lacks {', '.join(row.missing_columns)}" if row.missing_columns
            else "it has no records"
        )
        _LOG.warning("rejected %s: %s", row.path, fault)
    rejected = spark.createDataFrame([(r.path,) for r in bad], "path string")
    accepted = objects.join(rejected, "path", "left_anti")
    records = bronze_records(accepted, member).records
    if records.isEmpty():
        raise EmptyInputError("no accepted object holds a record; Silver was not changed")
    arrivals = accepted.select("path", F.col("modified_at").alias("received_at"))
    overwrite_parquet(records.join(arrivals, "path"), staging_path)
    landed = read_parquet(spark, staging_path)
    new = flag_transactions(select_raw_fields(landed, keep=("received_at",)), keep=("received_at",))

    changes = upsert_change_summary(_touched_weeks(paths.silver, new), new).first()
    silver = merge_into_silver(paths.silver, new)
    report = report_and_gate(silver, None, paths.report, threshold)
    publish_risk_by_region(silver, paths.risk_by_region)
    publish_top_receivers(silver, paths.top_receivers)
    return report.select(
        F.lit(objects.count()).cast("bigint").alias("objects"),
        F.array(*[F.lit(r.path) for r in bad]).cast("array<string>").alias("rejected"),
        F.lit(changes["new_records"]).cast("bigint").alias("raw_rows"),
        F.lit(changes["inserted"]).cast("bigint").alias("inserted"),
        "clean_rows",
        "problem_rows",
        "conformity_overall",
        "passed",
    )


def withdraw_bad_deliveries(raw: DataFrame, paths: RunPaths, threshold: float = MIN_CONFORMITY) -> DataFrame:
    """Take deliveries below the quality limit back out of Silver; return the transactions changed.

    ``raw`` holds all records landed so far, and Silver (stored by
    :func:`store_silver_by_week`) their valid ones. Each withdrawn delivery is
    logged by name. Only the event weeks of changed transactions are built anew,
    from the remaining deliveries, and all take effect at once: a run that stops
    leaves the old or the new table, and a second run changes nothing. A new report is
    saved; both Gold tables follow if Silver passes the gate, else stay as they were.
    """
    bad = cut_lineage(quality_by_source_file(raw).where(F.col("conformity_overall") < threshold).select("source_file"))
    for row in bad.toLocalIterator():
        _LOG.warning("withdrew %s: its conformity is below %s%%", row.source_file, threshold)
    changes = cut_lineage(withdrawal_changes(raw, bad))
    changed = changes.select(_event_week(epoch_seconds_to_timestamp(F.col("timestamp_unix"))).alias("week")).distinct()
    weeks = [r.week for r in changed.collect()]  # as many as the calendar has, at most
    if weeks:
        week = _event_week(epoch_seconds_to_timestamp(lenient_long("timestamp")))
        rest = valid_records(raw.join(bad, "source_file", "left_anti").where(week.isin(weeks)))
        replace_parts(_by_week(rest), paths.silver, "event_week", emptied=weeks)
    silver = read_table(raw.sparkSession, paths.silver)
    try:
        report_and_gate(silver, None, paths.report, threshold)
    except QualityGateError as failure:
        _LOG.warning("Gold stays as it was: %s", failure)
        return changes
    publish_risk_by_region(silver, paths.risk_by_region)
    publish_top_receivers(silver, paths.top_receivers)
    return changes


def report_from_objects(
    objects: DataFrame,
    staging_path: str,
    silver_path: str,
    report_path: str,
    member: str = DEFAULT_MEMBER,
    threshold: float = MIN_CONFORMITY,
) -> DataFrame:
    """Ingest landed objects into Silver, then report and gate with raw rows
    counted as physical data lines of the objects read.

    Counting lines rather than parsed records is how a landed file is
    audited: blank lines and quoted line breaks count, so they show up as
    removed duplicates. Archives lacking ``member`` are skipped, both in the
    ingest and in the line count.
    """
    result = bronze_objects_to_silver(objects, staging_path, silver_path, member)
    lines = raw_line_count(objects, member).agg(F.sum("lines").alias("lines")).first()["lines"] or 0
    return report_and_gate(result.ingest.silver, int(lines), report_path, threshold)
