"""Column names and schemas of the raw, Silver and Gold tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 13 text fields of a raw transaction record, in landed-CSV order.
RAW_FIELDS: tuple[str, ...] = (
    "timestamp",
    "sending_address",
    "receiving_address",
    "amount",
    "transaction_type",
    "location_region",
    "ip_prefix",
    "login_frequency",
    "session_duration",
    "purchase_pattern",
    "age_group",
    "risk_score",
    "anomaly",
)

# Flag columns, one per quality rule.
FLAG_AMOUNT = "dq_flag_amount"
FLAG_RISK = "dq_flag_risk_score"
FLAG_REGION = "dq_flag_region"
FLAGS: tuple[str, ...] = (FLAG_AMOUNT, FLAG_RISK, FLAG_REGION)

# Sentinels that mark a known-bad value in the raw text.
AMOUNT_SENTINEL = "none"
RISK_SENTINEL = "none"
REGION_SENTINEL = "0"

# Transaction types that win de-duplication.
FRAUD_TYPES: tuple[str, ...] = ("scam", "phishing")
SALE = "sale"

# The natural key of a transaction: sender, receiver and epoch second.
KEY_ADDRESSES: tuple[str, ...] = ("sending_address", "receiving_address")

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_FIELDS])

FLAGGED_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestamp_unix", T.LongType(), True),
        T.StructField("sending_address", T.StringType(), True),
        T.StructField("receiving_address", T.StringType(), True),
        T.StructField("amount", T.DoubleType(), True),
        T.StructField("transaction_type", T.StringType(), True),
        T.StructField("location_region", T.StringType(), True),
        T.StructField("ip_prefix", T.DoubleType(), True),
        T.StructField("login_frequency", T.IntegerType(), True),
        T.StructField("session_duration", T.IntegerType(), True),
        T.StructField("purchase_pattern", T.StringType(), True),
        T.StructField("age_group", T.StringType(), True),
        T.StructField("risk_score", T.DoubleType(), True),
        T.StructField("anomaly", T.StringType(), True),
        T.StructField(FLAG_AMOUNT, T.BooleanType(), True),
        T.StructField(FLAG_RISK, T.BooleanType(), True),
        T.StructField(FLAG_REGION, T.BooleanType(), True),
    ]
)

SILVER_SCHEMA = T.StructType([f for f in FLAGGED_SCHEMA.fields if f.name != "timestamp_unix"])
SILVER_COLUMNS: tuple[str, ...] = tuple(SILVER_SCHEMA.fieldNames())

RISK_BY_REGION_SCHEMA = T.StructType(
    [
        T.StructField("location_region", T.StringType(), True),
        T.StructField("avg_risk_score", T.DoubleType(), True),
    ]
)

TOP_RECEIVERS_SCHEMA = T.StructType(
    [
        T.StructField("receiving_address", T.StringType(), True),
        T.StructField("amount", T.DoubleType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
    ]
)

REPORT_COLUMNS: tuple[str, ...] = (
    "raw_rows",
    "clean_rows",
    "duplicates_removed",
    "errors_amount",
    "errors_risk_score",
    "errors_region",
    "problem_rows",
    "conformity_amount",
    "conformity_risk_score",
    "conformity_region",
    "conformity_overall",
    "band",
)

REPORT_SCHEMA = T.StructType(
    [T.StructField(c, T.LongType(), True) for c in REPORT_COLUMNS[:7]]
    + [T.StructField(c, T.DoubleType(), True) for c in REPORT_COLUMNS[7:11]]
    + [
        T.StructField("band", T.StringType(), True),
        T.StructField("passed", T.BooleanType(), True),
        T.StructField("generated_at", T.StringType(), True),
    ]
)

# Known values of each categorical raw field; anything else is a variant or an unknown.
KNOWN_CATEGORIES: dict[str, tuple[str, ...]] = {
    "transaction_type": ("sale", "purchase", "transfer", "scam", "phishing"),
    "location_region": ("North America", "South America", "Europe", "Asia", "Africa"),
    "ip_prefix": ("10.0", "172.16", "172.0", "192.168", "192.0"),
    "purchase_pattern": ("online", "in-store", "recurring", "bulk"),
    "age_group": ("18-25", "26-35", "36-45", "46-60", "60+"),
    "anomaly": ("low_risk", "moderate_risk", "high_risk"),
}
