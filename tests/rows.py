"""Small hand-built inputs for the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.schema import RAW_FIELDS, RAW_SCHEMA


def raw_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Raw records from dicts of the fields that matter; other fields get valid text."""
    filler = {
        "ip_prefix": "10.0",
        "login_frequency": "3",
        "session_duration": "60",
        "purchase_pattern": "online",
        "age_group": "18-25",
        "anomaly": "low_risk",
    }
    full = [tuple({**filler, **r}.get(c) for c in RAW_FIELDS) for r in rows]
    return spark.createDataFrame(full, RAW_SCHEMA)


# Ten made-up records that exercise NULL flags, non-sentinel junk, fraud priority and
# fractional or unreadable event times.
EDGE_ROWS = [
    dict(timestamp="100", sending_address="s1", receiving_address="r1", amount="900",
         transaction_type="sale", location_region="Asia", risk_score="10"),
    dict(timestamp="200", sending_address="s1", receiving_address="r1", amount="n/a",
         transaction_type="sale", location_region="Asia", risk_score="20"),
    dict(timestamp="100", sending_address="s2", receiving_address="r2", amount="500",
         transaction_type="sale", location_region="Europe", risk_score="30"),
    dict(timestamp="200", sending_address="s2", receiving_address="r2", amount="none",
         transaction_type="sale", location_region="Europe", risk_score="40"),
    dict(timestamp="100", sending_address="s3", receiving_address="r3", amount=None,
         transaction_type="sale", location_region="Europe", risk_score=None),
    dict(timestamp="100", sending_address="s4", receiving_address="r4", amount="800",
         transaction_type="sale", location_region="Asia", risk_score="50"),
    dict(timestamp="100", sending_address="s4", receiving_address="r4", amount="none",
         transaction_type="phishing", location_region="0", risk_score="none"),
    dict(timestamp="bad", sending_address="s5", receiving_address="r5", amount="10",
         transaction_type="transfer", location_region="Africa", risk_score="n/a"),
    dict(timestamp="worse", sending_address="s5", receiving_address="r5", amount="10",
         transaction_type="scam", location_region="Africa", risk_score="n/a"),
    dict(timestamp="300.9", sending_address="s6", receiving_address="r6", amount="700",
         transaction_type="sale", location_region="0", risk_score="60"),
]
