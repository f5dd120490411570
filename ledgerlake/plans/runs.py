"""Runnable queries over a folder of tables.

Each function takes a SparkSession and a folder holding ``txn_raw.parquet``,
``silver_txn.parquet`` and ``bronze_files.parquet`` and returns the query's
DataFrame. Jobs that write tables write them to a fresh folder under the
session's ``spark.checkpoint.dir`` and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import (
    activity,
    alarms,
    approx,
    audit,
    distributions,
    flagging,
    gold,
    graph,
    history,
    models,
    payments,
    quality,
    rules,
    spelling,
    upsert,
)
from ledgerlake.operators.dedup import priority_dedup as _priority_dedup
from ledgerlake.operators.withdrawal import valid_records
from ledgerlake.plans import jobs
from ledgerlake.plans.workspace import new_run_dir
from ledgerlake.sources import objects as bronze
from ledgerlake.sources.tables import read_parquet


def raw_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw transaction records table."""
    return read_parquet(spark, f"{tables_dir}/txn_raw.parquet")


def silver_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The existing Silver table."""
    return read_parquet(spark, f"{tables_dir}/silver_txn.parquet")


def bronze_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed Bronze objects, as a binary-file read yields them."""
    return read_parquet(spark, f"{tables_dir}/bronze_files.parquet")


# Typing, flagging and de-duplication of raw records.


def flag_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flagging.flag_transactions(flagging.select_raw_fields(raw_table(spark, tables_dir)))


def parse_epoch_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flagging.parse_epoch_text(raw_table(spark, tables_dir))


def priority_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _priority_dedup(flag_transactions(spark, tables_dir))


def raw_flag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flagging.raw_flag_counts(raw_table(spark, tables_dir))


def bronze_to_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_run_dir(spark, "bronze_to_silver")
    return jobs.bronze_to_silver(raw_table(spark, tables_dir), f"{out}/silver").silver


# Gold reports over Silver.


def risk_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.risk_by_region(silver_table(spark, tables_dir))


def publish_risk_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_run_dir(spark, "publish_risk_by_region")
    return jobs.publish_risk_by_region(silver_table(spark, tables_dir), f"{out}/risk_by_region")


def latest_sale_per_receiver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.latest_sale_per_receiver(silver_table(spark, tables_dir))


def top_receivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.top_receivers(silver_table(spark, tables_dir))


def publish_top_receivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_run_dir(spark, "publish_top_receivers")
    return jobs.publish_top_receivers(silver_table(spark, tables_dir), f"{out}/top_receivers")


def top_receivers_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.top_receivers_by_region(silver_table(spark, tables_dir))


def risk_by_region_and_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.risk_by_region_and_type(silver_table(spark, tables_dir))


def fraud_share_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.fraud_share_by_region(silver_table(spark, tables_dir))


def risk_by_anomaly_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.risk_by_anomaly_label(silver_table(spark, tables_dir))


def daily_risk_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.daily_risk_by_region(silver_table(spark, tables_dir))


def risk_score_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.risk_score_histogram(silver_table(spark, tables_dir))


# Quality measures and the gated pipeline.


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.quality_report(silver_table(spark, tables_dir))


def report_and_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_run_dir(spark, "report_and_gate")
    ingest = jobs.bronze_to_silver(raw_table(spark, tables_dir), f"{out}/silver")
    return jobs.report_and_gate(ingest.silver, ingest.raw_rows, f"{out}/report")


def gated_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_run_dir(spark, "gated_run")
    paths = jobs.RunPaths(
        silver=f"{out}/silver",
        report=f"{out}/report",
        risk_by_region=f"{out}/gold/risk_by_region",
        top_receivers=f"{out}/gold/top_receivers",
    )
    return jobs.gated_run(raw_table(spark, tables_dir), paths)


def daily_conformity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.daily_conformity(silver_table(spark, tables_dir))


def flag_combinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.flag_combinations(silver_table(spark, tables_dir))


def quality_by_source_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.quality_by_source_file(raw_table(spark, tables_dir))


# Activity reports.


def receiver_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.receiver_activity(silver_table(spark, tables_dir))


def sender_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.sender_activity(silver_table(spark, tables_dir))


def sender_receiver_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.sender_receiver_pairs(silver_table(spark, tables_dir))


def fraud_receivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.fraud_receivers(silver_table(spark, tables_dir))


def hourly_volume_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.hourly_volume_by_type(silver_table(spark, tables_dir))


def amount_by_pattern_and_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.amount_by_pattern_and_age(silver_table(spark, tables_dir))


def anomaly_type_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.anomaly_type_crosstab(silver_table(spark, tables_dir))


def behaviour_profile_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.behaviour_profile_by_label(silver_table(spark, tables_dir))


def new_receivers_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.new_receivers_per_day(silver_table(spark, tables_dir))


# Audits of raw records and Silver.


def replayed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.replayed_records(raw_table(spark, tables_dir))


def dedup_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.dedup_audit(raw_table(spark, tables_dir))


def category_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.category_census(raw_table(spark, tables_dir))


def unflagged_invalid_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.unflagged_invalid_values(raw_table(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.late_arrivals(raw_table(spark, tables_dir))


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.column_profile(silver_table(spark, tables_dir))


# Approximate answers.


def approx_distinct_senders_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_senders_by_region(silver_table(spark, tables_dir))


def approx_amount_quantiles_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_amount_quantiles_by_type(silver_table(spark, tables_dir))


def approx_heavy_receivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_heavy_receivers(raw_table(spark, tables_dir))


def sampled_conformity_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.sampled_conformity_estimate(raw_table(spark, tables_dir))


# Landed Bronze objects.


def csv_object_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bronze.csv_object_scan(bronze_objects(spark, tables_dir))


def zip_member_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bronze.zip_member_scan(bronze_objects(spark, tables_dir), skip_missing=True).records


def raw_line_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bronze.raw_line_count(bronze_objects(spark, tables_dir))


def bronze_object_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bronze.bronze_object_validation(bronze_objects(spark, tables_dir))


def report_from_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_run_dir(spark, "report_from_objects")
    return jobs.report_from_objects(
        bronze_objects(spark, tables_dir), f"{out}/raw", f"{out}/silver", f"{out}/report"
    )


def bronze_objects_to_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_run_dir(spark, "bronze_objects_to_silver")
    result = jobs.bronze_objects_to_silver(bronze_objects(spark, tables_dir), f"{out}/raw", f"{out}/silver")
    return result.ingest.silver


# Merging new records into Silver.


def _new_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = raw_table(spark, tables_dir)
    return flagging.flag_transactions(flagging.select_raw_fields(raw, keep=("received_at",)), keep=("received_at",))


def silver_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_run_dir(spark, "silver_upsert")
    jobs.store_silver_by_week(silver_table(spark, tables_dir), f"{out}/silver")
    return jobs.merge_into_silver(f"{out}/silver", _new_records(spark, tables_dir))


def landing_update_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_run_dir(spark, "landing_update_run")
    paths = jobs.RunPaths(
        silver=f"{out}/silver",
        report=f"{out}/report",
        risk_by_region=f"{out}/gold/risk_by_region",
        top_receivers=f"{out}/gold/top_receivers",
    )
    jobs.store_silver_by_week(silver_table(spark, tables_dir), paths.silver)
    return jobs.landing_update_run(bronze_objects(spark, tables_dir), paths, f"{out}/landed")


def withdraw_bad_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_run_dir(spark, "withdraw_bad_deliveries")
    paths = jobs.RunPaths(*(f"{out}/{name}" for name in ("silver", "report", "risk_by_region", "top_receivers")))
    raw = raw_table(spark, tables_dir)
    jobs.store_silver_by_week(valid_records(raw), paths.silver)
    return jobs.withdraw_bad_deliveries(raw, paths)


def upsert_change_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return upsert.upsert_change_summary(silver_table(spark, tables_dir), _new_records(spark, tables_dir))


# The past of transactions and wallets, and shifts in values.


def transaction_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.transaction_history(raw_table(spark, tables_dir))


def risk_by_region_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.risk_by_region_history(transaction_history(spark, tables_dir))


def distinct_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payments.distinct_payments(flag_transactions(spark, tables_dir))


def bad_delivery_alarm(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alarms.bad_delivery_alarm(_new_records(spark, tables_dir))


def misspelt_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spelling.misspelt_values(raw_table(spark, tables_dir), silver_table(spark, tables_dir))


def column_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.column_rules(silver_table(spark, tables_dir))


def prior_wallet_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.prior_wallet_activity(silver_table(spark, tables_dir))


def risk_threshold_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distributions.risk_threshold_curve(silver_table(spark, tables_dir))


def load_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distributions.load_drift_report(silver_table(spark, tables_dir), flag_transactions(spark, tables_dir))


# The payment graph.


def address_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.address_components(silver_table(spark, tables_dir))


def fraud_exposure_hops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.fraud_exposure_hops(silver_table(spark, tables_dir))


def receiver_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.receiver_pagerank(silver_table(spark, tables_dir))


# Learned scores.


def fraud_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.fraud_classifier(silver_table(spark, tables_dir))


def alert_incoming_fraud(spark: SparkSession, tables_dir: str) -> DataFrame:
    model = new_run_dir(spark, "alert_incoming_fraud")
    models.learn_fraud_alerts(silver_table(spark, tables_dir), model)
    return models.alert_incoming_fraud(priority_dedup(spark, tables_dir), model)


def anomaly_label_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.anomaly_label_classifier(silver_table(spark, tables_dir))


def amount_outlier_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.amount_outlier_scores(silver_table(spark, tables_dir))
