"""Streaming jobs over raw transaction records.

Every job takes a streaming DataFrame of raw records (13 text fields,
``source_file`` and ``received_at``), keeps its progress in a checkpoint
folder, and can be stopped and restarted at any point without losing a
record or applying one twice.

Silver is kept merge-on-read: each micro-batch appends one fraud-priority
candidate per key to a change log (``batch_id=N`` folders written once), and
reading Silver applies the same fraud-priority de-duplication over the log.
Because the winner rule (scam or phishing first, otherwise any) does not
depend on arrival order, the result equals a one-shot batch ingest, and a
batch costs work in proportion to its own size, not to the table's.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.functions.casts import epoch_seconds_to_timestamp, lenient_long
from ledgerlake.functions.predicates import is_false, valid_amount
from ledgerlake.operators.dedup import first_per_key, priority_order
from ledgerlake.operators.flagging import flag_transactions, raw_flag_counts, select_raw_fields
from ledgerlake.operators.gold import valid_sales
from ledgerlake.operators.quality import MIN_CONFORMITY, conformity, raw_flag_expressions
from ledgerlake.schema import FLAG_REGION, FLAG_RISK, KEY_ADDRESSES, RAW_FIELDS, SILVER_COLUMNS
from ledgerlake.streaming.batches import ROWS_PER_FILE, read_batches, write_batch_once


#: Batches after which a Silver change log is compacted, so that reading it stays cheap.
COMPACT_EVERY = 24


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job keeps its checkpoint and its tables."""

    checkpoint: str
    tables: str

    def table(self, name: str) -> str:
        return f"{self.tables.rstrip('/')}/{name}"


def _start(stream: DataFrame, paths: StreamPaths, handler, trigger_once: bool) -> StreamingQuery:
    writer = stream.writeStream.option("checkpointLocation", paths.checkpoint).foreachBatch(handler)
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="1 minute")
    return writer.start()


# Silver, merge-on-read.


_KEY = [*KEY_ADDRESSES, "timestamp_unix"]
# Event week of a key's epoch second; keys without one share a week no real second can have.
_WEEK_SECONDS = 7 * 86400
_NO_WEEK = -(2**63)


def silver_candidates(batch: DataFrame) -> DataFrame:
    """One fraud-priority candidate per key of a batch of raw records, with its event week.

    The change log is partitioned by event week inside each batch folder, so
    looking up earlier rows of a batch's keys reads only the weeks it touches
    (mostly the current one, plus those of late rows).
    """
    flagged = flag_transactions(select_raw_fields(batch))
    week = F.coalesce(F.floor(F.col("timestamp_unix") / F.lit(_WEEK_SECONDS)), F.lit(_NO_WEEK)).cast("bigint")
    return first_per_key(flagged, _KEY, priority_order()).select(
        *SILVER_COLUMNS, "timestamp_unix", week.alias("event_week")
    )


def compacted_path(log_path: str) -> str:
    """Where compacted versions of a Silver change log live (``batch_id=M`` holds Silver up to batch M)."""
    return f"{log_path.rstrip('/')}_compacted"


def _silver_parts(spark: SparkSession, log_path: str, before_batch: int | None = None) -> list[DataFrame]:
    """The newest complete compacted version plus the log batches after it (and before ``before_batch``).

    Each part has the Silver columns, ``timestamp_unix`` and ``event_week``.
    """
    parts: list[DataFrame] = []
    covered = -1
    base = read_batches(spark, compacted_path(log_path))
    if base is not None:
        versions = base if before_batch is None else base.where(F.col("batch_id") < F.lit(before_batch))
        newest = versions.agg(F.max("batch_id")).first()[0]
        if newest is not None:
            covered = newest
            parts.append(base.where(F.col("batch_id") == F.lit(covered)).drop("batch_id"))
    log = read_batches(spark, log_path)
    if log is not None:
        recent = log.where(F.col("batch_id") > F.lit(covered))
        if before_batch is not None:
            recent = recent.where(F.col("batch_id") < F.lit(before_batch))
        parts.append(recent.drop("batch_id"))
    return parts


def read_silver_log(spark: SparkSession, log_path: str, with_keys: bool = False) -> DataFrame:
    """The current Silver table of a change log: fraud-priority dedup over the
    newest compacted version and the batches logged after it.

    ``with_keys`` adds each row's ``timestamp_unix`` and ``event_week``.
    """
    extra = ("timestamp_unix", "event_week") if with_keys else ()
    parts = _silver_parts(spark, log_path)
    if not parts:
        from ledgerlake.schema import SILVER_SCHEMA

        empty = spark.createDataFrame([], SILVER_SCHEMA)
        return empty.select("*", *[F.lit(None).cast("bigint").alias(c) for c in extra])
    rows = reduce(DataFrame.unionByName, parts)
    return first_per_key(rows, _KEY, priority_order()).select(*SILVER_COLUMNS, *extra)


def compact_silver_log(spark: SparkSession, log_path: str, upto_batch: int) -> bool:
    """Fold the change log up to ``upto_batch`` into a compacted version (once per batch id).

    Later reads and key lookups start from this version and only the batches
    logged after it, so their cost stops growing with the number of batches.
    """
    parts = _silver_parts(spark, log_path, before_batch=upto_batch + 1)
    if not parts:
        return False
    rows = reduce(DataFrame.unionByName, parts)
    current = first_per_key(rows, _KEY, priority_order()).select(*SILVER_COLUMNS, "timestamp_unix", "event_week")
    return write_batch_once(current, compacted_path(log_path), upto_batch, partition_by=("event_week",))


def write_candidates(candidates: DataFrame, batch_id: int, log_path: str, cached: bool = True) -> bool:
    """Store one batch's candidates in the Silver change log (once per batch id).

    Cached candidates keep every shuffle partition of the plan that made them,
    so their files are sized by row count; uncached ones are left to adaptive
    execution, which merges small partitions before the write.
    """
    return write_batch_once(candidates, log_path, batch_id, partition_by=("event_week",), size_by_count=cached)


def upsert_batch(batch: DataFrame, batch_id: int, log_path: str) -> bool:
    """Apply one micro-batch of raw records to the Silver change log (once per batch id)."""
    return write_candidates(silver_candidates(batch), batch_id, log_path, cached=False)


def _null_safe_keys(left: DataFrame, right: DataFrame) -> F.Column:
    return reduce(operator.and_, [left[c].eqNullSafe(right[c]) for c in _KEY])


def winner_changes(candidates: DataFrame, batch_id: int, log_path: str) -> tuple[DataFrame, DataFrame]:
    """Rows a batch adds to Silver and the rows they replace.

    Earlier rows of the batch's keys are read from the change log (batches
    before ``batch_id``, event weeks the batch touches only). Per key the
    winner under the full fraud-priority order is taken over the earlier
    winner and the batch's candidate, exactly as a one-shot ingest would; an
    earlier row wins ties, so an unchanged key produces no change.
    Returns (added, replaced).
    """
    spark = candidates.sparkSession
    parts = _silver_parts(spark, log_path, before_batch=batch_id)
    fresh = candidates.withColumn("is_new", F.lit(True))
    if not parts:
        return fresh.drop("is_new"), candidates.limit(0)
    weeks = candidates.select("event_week").distinct()
    keys = candidates.select(*_KEY)
    # The week filter is applied to each stored part on its own, so Spark
    # prunes every part's week partitions before anything is read. Weeks are few
    # and each holds many rows: shuffled by week, a whole one would meet in one task.
    pruned = [part.join(F.broadcast(weeks), "event_week", "left_semi") for part in parts]
    touched = reduce(DataFrame.unionByName, pruned)
    touched = touched.join(keys, _null_safe_keys(touched, keys), "left_semi")
    earlier = first_per_key(touched, _KEY, priority_order()).withColumn("is_new", F.lit(False))
    both = earlier.unionByName(fresh)
    winners = first_per_key(both, _KEY, [*priority_order(), F.col("is_new").asc()])
    added = winners.where("is_new").drop("is_new")
    replaced = earlier.join(added.select(*_KEY), _null_safe_keys(earlier, added.select(*_KEY)), "left_semi")
    return added, replaced.drop("is_new")


_TOTALS = ("rows", "scored", "finite_sum", "nan_scores", "pos_inf_scores", "neg_inf_scores")


def _region_contributions(rows: DataFrame, sign: int) -> DataFrame:
    """Signed per-region parts of the mean risk score (qualifying rows only)."""
    score = F.col("risk_score")
    finite = score.isNotNull() & ~F.isnan(score) & (F.abs(score) != F.lit(float("inf")))
    qualifying = rows.where(is_false(FLAG_RISK) & is_false(FLAG_REGION))
    return qualifying.groupBy("location_region").agg(
        (F.lit(sign) * F.count(F.lit(1))).alias("rows"),
        (F.lit(sign) * F.count(score)).alias("scored"),
        (F.lit(float(sign)) * F.coalesce(F.sum(F.when(finite, score)), F.lit(0.0))).alias("finite_sum"),
        (F.lit(sign) * F.count_if(F.isnan(score))).alias("nan_scores"),
        (F.lit(sign) * F.count_if(score == F.lit(float("inf")))).alias("pos_inf_scores"),
        (F.lit(sign) * F.count_if(score == F.lit(float("-inf")))).alias("neg_inf_scores"),
    )


def _latest_before(spark: SparkSession, root: str, batch_id: int) -> DataFrame | None:
    table = read_batches(spark, root)
    if table is None:
        return None
    earlier = table.where(F.col("batch_id") < F.lit(batch_id))
    newest = earlier.agg(F.max("batch_id")).first()[0]
    if newest is None:
        return None
    return earlier.where(F.col("batch_id") == F.lit(newest)).drop("batch_id")


def update_region_totals(added: DataFrame, replaced: DataFrame, batch_id: int, totals_path: str) -> bool:
    """Fold one batch's Silver changes into the per-region risk totals (once per batch id).

    The totals table has one row per region, so a batch costs work in
    proportion to its own changes, whatever the size of Silver.
    """
    spark = added.sparkSession
    parts = _region_contributions(added, 1).unionByName(_region_contributions(replaced, -1))
    previous = _latest_before(spark, totals_path, batch_id)
    if previous is not None:
        parts = previous.select("location_region", *_TOTALS).unionByName(parts)
    totals = (
        parts.groupBy("location_region")
        .agg(*[F.sum(c).alias(c) for c in _TOTALS])
        .where(F.col("rows") > 0)
    )
    return write_batch_once(totals.coalesce(1), totals_path, batch_id)


def region_risk_from_totals(totals: DataFrame) -> DataFrame:
    """risk_by_region from per-region totals: mean of scores, 4 places, highest first."""
    mean = (
        F.when(F.col("scored") == 0, F.lit(None).cast("double"))
        .when((F.col("nan_scores") > 0) | ((F.col("pos_inf_scores") > 0) & (F.col("neg_inf_scores") > 0)), F.lit(float("nan")))
        .when(F.col("pos_inf_scores") > 0, F.lit(float("inf")))
        .when(F.col("neg_inf_scores") > 0, F.lit(float("-inf")))
        .otherwise(F.col("finite_sum") / F.col("scored"))
    )
    return totals.select("location_region", F.round(mean, 4).alias("avg_risk_score")).orderBy(
        F.col("avg_risk_score").desc_nulls_last(), F.col("location_region").asc_nulls_last()
    )


def _maybe_compact(spark: SparkSession, log_path: str, batch_id: int, compact_every: int) -> None:
    if compact_every and (batch_id + 1) % compact_every == 0:
        compact_silver_log(spark, log_path, batch_id)


def incremental_bronze_ingest(
    stream: DataFrame, paths: StreamPaths, trigger_once: bool = True, compact_every: int = COMPACT_EVERY
) -> StreamingQuery:
    """Ingest a raw-record stream into Silver batch by batch (table ``silver_log``).

    The log is compacted after every ``compact_every`` batches, or never if that is 0.
    """
    log = paths.table("silver_log")

    def handle(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(batch, batch_id, log)
        _maybe_compact(batch.sparkSession, log, batch_id, compact_every)

    return _start(stream, paths, handle, trigger_once)


GOLD_REPORTS = ("risk_by_region", "top_receivers")


_LATEST_COLUMNS = ("receiving_address", "amount", "timestamp", "sending_address", "timestamp_unix")


def _latest_order() -> list:
    return [F.col("timestamp").desc_nulls_last(), F.col("amount").desc_nulls_last()]


def update_latest_sales(
    added: DataFrame, replaced: DataFrame, batch_id: int, latest_path: str, log_path: str
) -> DataFrame:
    """Fold one batch's Silver changes into the latest valid sale per receiver.

    A receiver's latest sale changes only through its own rows: added valid
    sales compete with the stored latest one; when the stored latest sale
    itself was replaced (say, relabelled as a scam), that receiver's latest
    is looked up again in Silver, for the affected receivers only and only in
    batches where this happens. The table has one row per receiver and is
    stored under each batch id; returns the new version.
    """
    spark = added.sparkSession
    fresh = valid_sales(added).select(*_LATEST_COLUMNS)
    gone = valid_sales(replaced).select(*_LATEST_COLUMNS)
    previous = _latest_before(spark, latest_path, batch_id)
    if previous is None:
        merged = fresh
    else:
        match = [previous[c].eqNullSafe(gone[c]) for c in ("receiving_address", "sending_address", "timestamp_unix")]
        retracted = previous.join(gone, reduce(operator.and_, match), "left_semi").select("receiving_address")
        kept = previous.join(
            retracted, previous["receiving_address"].eqNullSafe(retracted["receiving_address"]), "left_anti"
        )
        merged = kept.unionByName(fresh)
        if not retracted.isEmpty():
            silver_sales = valid_sales(read_silver_log(spark, log_path, with_keys=True)).select(*_LATEST_COLUMNS)
            redo = silver_sales.join(
                retracted, silver_sales["receiving_address"].eqNullSafe(retracted["receiving_address"]), "left_semi"
            )
            merged = merged.unionByName(redo)
    latest = first_per_key(merged, ["receiving_address"], _latest_order()).cache()
    try:
        write_batch_once(latest, latest_path, batch_id, size_by_count=True)
    finally:
        latest.unpersist()
    return _latest_before(spark, latest_path, batch_id + 1)


def streaming_gold(
    stream: DataFrame,
    paths: StreamPaths,
    trigger_once: bool = True,
    k: int = 3,
    reports: tuple[str, ...] = GOLD_REPORTS,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Keep Silver and both Gold reports current as raw records stream in.

    Both are maintained from each batch's Silver changes (rows added, rows
    they replace): risk by region as per-region totals (``region_totals``),
    the top receivers from a latest-valid-sale-per-receiver table
    (``latest_sales``) whose top ``k`` is stored per batch
    (``top_receivers``). A later scam record that replaces a sale is
    reflected at once in both.
    """
    log = paths.table("silver_log")

    def handle(batch: DataFrame, batch_id: int) -> None:
        candidates = silver_candidates(batch).cache()
        try:
            added, replaced = winner_changes(candidates, batch_id, log)
            added, replaced = added.cache(), replaced.cache()
            if "risk_by_region" in reports:
                update_region_totals(added, replaced, batch_id, paths.table("region_totals"))
            write_candidates(candidates, batch_id, log)
            if "top_receivers" in reports:
                latest = update_latest_sales(added, replaced, batch_id, paths.table("latest_sales"), log)
                top = latest.orderBy(F.col("amount").desc_nulls_last(), F.col("receiving_address").asc_nulls_last())
                write_batch_once(top.limit(k).select("receiving_address", "amount", "timestamp").coalesce(1),
                                 paths.table("top_receivers"), batch_id)
            added.unpersist()
            replaced.unpersist()
        finally:
            candidates.unpersist()
        _maybe_compact(batch.sparkSession, log, batch_id, compact_every)

    return _start(stream, paths, handle, trigger_once)


def read_region_risk(spark: SparkSession, totals_path: str) -> DataFrame:
    """The current risk by region kept by :func:`streaming_gold`."""
    return region_risk_from_totals(latest_batch(spark, totals_path))


def latest_batch(spark: SparkSession, root: str) -> DataFrame:
    """The rows stored by the newest batch of a per-batch table."""
    table = read_batches(spark, root)
    newest = table.agg(F.max("batch_id")).first()[0]
    return table.where(F.col("batch_id") == F.lit(newest)).drop("batch_id")


# Running counts and exact dedup.


def streaming_flag_counts(stream: DataFrame, paths: StreamPaths, trigger_once: bool = True) -> StreamingQuery:
    """Running raw-record and flag counts, kept in Spark's checkpointed state store.

    A streaming global aggregate in complete mode; each batch stores the
    current one-row totals under its batch id.
    """
    counts = raw_flag_counts(stream)
    out = paths.table("flag_counts")

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(batch, out, batch_id)

    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", paths.checkpoint)
    writer = writer.foreachBatch(handle)
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="1 minute")
    return writer.start()


def streaming_exact_dedup(stream: DataFrame, paths: StreamPaths, trigger_once: bool = True) -> StreamingQuery:
    """Drop exact repeats (all 13 fields equal), keeping the first arrival, with no time limit.

    Each batch stores its earliest copy per record; reading takes the earliest
    over all batches, so a copy arriving days later never adds a row.
    """
    out = paths.table("distinct_records")

    def handle(batch: DataFrame, batch_id: int) -> None:
        first = batch.groupBy(*RAW_FIELDS).agg(F.min(F.struct("received_at", "source_file")).alias("first"))
        write_batch_once(first, out, batch_id)

    return _start(stream, paths, handle, trigger_once)


def read_distinct_records(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct raw record with its earliest arrival and that copy's landing object."""
    log = read_batches(spark, root)
    return (
        log.groupBy(*RAW_FIELDS)
        .agg(F.min("first").alias("first"))
        .select(*RAW_FIELDS, F.col("first.source_file").alias("source_file"), F.col("first.received_at").alias("received_at"))
    )


# Late rows.


def _event_time(df: DataFrame) -> DataFrame:
    return df.withColumn("event_time", epoch_seconds_to_timestamp(lenient_long("timestamp")))


def late_rows(batch: DataFrame, prior_max_event: F.Column, late_after_seconds: int = 86400) -> DataFrame:
    """Flag records of a batch that arrive more than a day behind the stream's event time.

    A record's horizon is the largest event time of every record with a
    strictly earlier arrival, minus the allowed lateness. The running maximum
    is computed in two levels, so no window spans the whole batch: a prefix
    over the per-arrival-second maxima (one row per second of the batch),
    then a running maximum within each arrival second. Batches must arrive in
    arrival order, as a landing folder read oldest file first delivers them.
    """
    timed = _event_time(batch).withColumn("arrival_us", F.unix_micros("received_at"))
    timed = timed.withColumn("second", F.floor(F.col("arrival_us") / F.lit(1_000_000)))
    per_second = timed.groupBy("second").agg(F.max("event_time").alias("second_max"))
    before_second = per_second.withColumn(
        "earlier_seconds_max",
        F.max("second_max").over(Window.orderBy("second").rowsBetween(Window.unboundedPreceding, -1)),
    ).select("second", "earlier_seconds_max")
    within = Window.partitionBy("second").orderBy("arrival_us").rangeBetween(Window.unboundedPreceding, -1)
    ranked = timed.withColumn("earlier_in_second_max", F.max("event_time").over(within)).join(
        before_second, "second"
    )
    seen = F.greatest(prior_max_event, F.col("earlier_seconds_max"), F.col("earlier_in_second_max"))
    lag = F.unix_seconds(seen) - F.unix_seconds("event_time")
    return ranked.withColumn(
        "lag_seconds", F.when(F.col("event_time").isNotNull() & seen.isNotNull(), lag)
    ).withColumn("is_late", F.coalesce(F.col("lag_seconds") > F.lit(late_after_seconds), F.lit(False)))


def streaming_late_row_quarantine(
    stream: DataFrame, paths: StreamPaths, trigger_once: bool = True, late_after_seconds: int = 86400
) -> StreamingQuery:
    """Divert records more than a day behind the stream's event time to ``quarantine``;
    pass on-time records to the Silver change log ``silver_log``.

    The largest event time seen so far is stored per batch as epoch seconds
    (``event_horizon``), so a replayed batch reads exactly the horizon it saw
    the first time, whatever the time zone of the process running it.
    """
    horizon_root = paths.table("event_horizon")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        history = read_batches(spark, horizon_root)
        prior = None
        if history is not None:
            prior = history.where(F.col("batch_id") < batch_id).agg(F.max("max_event_seconds")).first()[0]
        prior_event = F.timestamp_seconds(F.lit(prior).cast("bigint"))
        checked = late_rows(batch, prior_event, late_after_seconds).cache()
        try:
            late = checked.where("is_late").select(*RAW_FIELDS, "source_file", "received_at", F.col("lag_seconds").cast("bigint"))
            # Late rows are few: sent to few writers, they leave few files, while all tasks look for them.
            files = -(-late.count() // ROWS_PER_FILE)
            write_batch_once(late.repartition(max(1, files)), paths.table("quarantine"), batch_id)
            upsert_batch(checked.where(~F.col("is_late")), batch_id, paths.table("silver_log"))
            newest = checked.agg(F.max(F.unix_seconds("event_time")).alias("m")).first()["m"]
            top = max([t for t in (prior, newest) if t is not None], default=None)
            write_batch_once(spark.createDataFrame([(top,)], "max_event_seconds bigint"), horizon_root, batch_id)
        finally:
            checked.unpersist()

    return _start(stream, paths, handle, trigger_once)


# Windowed volume and per-batch gate.


def streaming_hourly_volume(
    stream: DataFrame, paths: StreamPaths, trigger_once: bool = True, late_after_seconds: int = 86400
) -> StreamingQuery:
    """Records and valid amount per event hour, each hour emitted once it closes.

    A record counts in its event hour (``rows``, ``valid_rows``, ``valid_amount``)
    if it arrives within ``late_after_seconds``. Any other counts in the hour it
    arrived in: as one of ``late_rows``, or of ``misdated_rows`` when its time is
    unreadable or after its arrival. So no event time can move the watermark past
    records still due, and with files in order of arrival none is dropped.
    An hour closes when records are that much newer than its end. Output:
    ``hourly_volume``, appended with Spark's exactly-once file sink.
    """
    flagged = flag_transactions(select_raw_fields(stream, keep=("received_at",)), keep=("received_at",))
    age = F.unix_seconds("received_at") - F.unix_seconds("timestamp")
    dated = F.coalesce(F.col("timestamp") <= F.col("received_at"), F.lit(False))
    late = dated & (age > F.lit(late_after_seconds))
    timely = dated & ~late
    valid = timely & valid_amount()
    hourly = (
        flagged.withColumn("clock", F.when(timely, F.col("timestamp")).otherwise(F.col("received_at")))
        .withWatermark("clock", f"{late_after_seconds} seconds")
        .groupBy(F.window("clock", "1 hour").alias("w"))
        .agg(
            F.count_if(timely).alias("rows"),
            F.count_if(valid).alias("valid_rows"),
            F.coalesce(F.sum(F.when(valid, F.col("amount"))), F.lit(0.0)).alias("valid_amount"),
            F.count_if(late).alias("late_rows"),
            F.count_if(~dated).alias("misdated_rows"),
        )
        .select(F.col("w.start").alias("hour"), "rows", "valid_rows", "valid_amount", "late_rows", "misdated_rows")
        # The closed hours of a batch are few: one small shuffle to a single
        # writer keeps the state store's tasks parallel and the sink's files few.
        .repartition(1)
    )
    writer = (
        hourly.writeStream.outputMode("append")
        .format("parquet")
        .option("path", paths.table("hourly_volume"))
        .option("checkpointLocation", paths.checkpoint)
    )
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="1 minute")
    return writer.start()


def batch_verdict(batch: DataFrame, batch_id: int, threshold: float = MIN_CONFORMITY) -> DataFrame:
    """One row judging a batch of raw records: counts, conformity and whether it passes."""
    from ledgerlake.operators.approx import any_flag_raw

    fa, fr, fg = raw_flag_expressions()
    counts = batch.agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(fa).alias("errors_amount"),
        F.count_if(fr).alias("errors_risk_score"),
        F.count_if(fg).alias("errors_region"),
        F.count_if(any_flag_raw()).alias("problem_rows"),
    )
    return counts.select(
        F.lit(batch_id).cast("bigint").alias("batch_id"),
        "*",
        conformity(F.col("problem_rows"), F.col("records")).alias("conformity_overall"),
    ).withColumn("passed", F.coalesce(F.col("conformity_overall") >= F.lit(threshold), F.lit(False)))


def streaming_quality_gate(
    stream: DataFrame, paths: StreamPaths, trigger_once: bool = True, threshold: float = MIN_CONFORMITY
) -> StreamingQuery:
    """Judge each batch against the conformity gate before it reaches Silver.

    Verdicts go to ``batch_verdicts``; a passing batch is applied to the Silver
    change log ``silver_log``; a failing batch is kept whole in ``rejected``.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.cache()
        try:
            verdict = batch_verdict(batch, batch_id, threshold).cache()
            if verdict.first()["passed"]:
                upsert_batch(batch, batch_id, paths.table("silver_log"))
            else:
                write_batch_once(batch, paths.table("rejected"), batch_id, size_by_count=True)
            write_batch_once(verdict.drop("batch_id"), paths.table("batch_verdicts"), batch_id)
        finally:
            batch.unpersist()

    return _start(stream, paths, handle, trigger_once)



def _streaming_sql() -> dict[str, str]:
    from ledgerlake.operators.dedup import PRIORITY_DEDUP_SQL
    from ledgerlake.operators.flagging import RAW_FLAG_COUNTS_SQL, whole_number_sql
    from ledgerlake.operators.gold import RISK_BY_REGION_SQL, TOP_RECEIVERS_SQL

    fields = ", ".join(f'"{c}"' if c == "timestamp" else c for c in RAW_FIELDS)
    silver = f"silver_txn AS ({PRIORITY_DEDUP_SQL})"
    top = TOP_RECEIVERS_SQL.replace("timezone('UTC', timestamp)", "timestamp")
    ts_unix = whole_number_sql('"timestamp"', "BIGINT")
    return {
        "incremental_bronze_ingest": PRIORITY_DEDUP_SQL,
        "streaming_flag_counts": RAW_FLAG_COUNTS_SQL,
        "streaming_exact_dedup": f"""
SELECT {fields}, m.s AS source_file, timezone('UTC', m.r) AS received_at
FROM (SELECT {fields}, min({{'r': received_at, 's': source_file}}) AS m FROM txn_raw GROUP BY ALL) AS t
""",
        "streaming_risk_by_region": f"WITH {silver}\n{RISK_BY_REGION_SQL}",
        "streaming_top_receivers": f"WITH {silver},\n{top.strip().removeprefix('WITH ')}",
        "streaming_late_row_quarantine": f"""
WITH e AS (
  SELECT *, CASE WHEN s BETWEEN -62135596800 AND 253402300799 THEN make_timestamp(s * 1000000) END AS event_time
  FROM (SELECT *, {ts_unix} AS s FROM txn_raw) AS t),
h AS (
  SELECT *, max(event_time) OVER (ORDER BY received_at
              RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS seen
  FROM e)
SELECT {fields}, source_file, timezone('UTC', received_at) AS received_at,
       (epoch(seen) - epoch(event_time))::BIGINT AS lag_seconds
FROM h
WHERE event_time IS NOT NULL AND seen IS NOT NULL AND epoch(seen) - epoch(event_time) > 86400
""",
    }


STREAMING_SQL = _streaming_sql()
