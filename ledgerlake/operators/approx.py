"""Approximate answers with stated error bounds: sketches and sampling.

Each trades exactness for a bounded-memory, single-pass plan whose partial
aggregates merge across tasks (HyperLogLog++ registers, quantile summaries).
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.predicates import is_false, round_half_up, valid_amount
from ledgerlake.operators.quality import raw_flag_expressions
from ledgerlake.schema import FLAG_REGION


def approx_distinct_senders_by_region(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and an estimate of distinct senders per region (HyperLogLog++, ``rsd`` relative error).

    With rsd 0.01 the 5 percent bound is five standard errors; small regions are
    counted exactly by the sketch's sparse form.
    """
    return (
        silver.where(is_false(FLAG_REGION))
        .groupBy("location_region")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.approx_count_distinct("sending_address", rsd).alias("senders_estimate"),
        )
    )


def approx_amount_quantiles_by_type(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimated median, 90th and 99th percentile of valid amounts per transaction type.

    ``percentile_approx`` returns a value of the group with rank error at most
    1/accuracy of the group size (0.01 percent by default, within the 1 percent asked).
    """
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (
        silver.where(valid_amount())
        .groupBy("transaction_type")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
        .select(
            "transaction_type",
            "rows",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


def approx_heavy_receivers(raw: DataFrame, share: float = 0.01) -> DataFrame:
    """Receiving addresses holding at least ``share`` of all raw records.

    Counts are exact (a partial + final hash aggregate, so the hot wallet is
    pre-combined in every task); the total is one global count. An exact count
    is within any error bound, and the cut is exactly ``share``.
    """
    total = raw.count()
    counts = (
        raw.where(F.col("receiving_address").isNotNull())
        .groupBy("receiving_address")
        .agg(F.count(F.lit(1)).alias("records_estimate"))
    )
    return counts.where(F.col("records_estimate") >= F.lit(share * total)).select(
        "receiving_address",
        "records_estimate",
        (F.col("records_estimate") / F.lit(float(total) if total else None)).alias("share_estimate"),
    )


def approx_heavy_receivers_sql(share: float = 0.01) -> str:
    return f"""
SELECT receiving_address, count(*)::BIGINT AS records_estimate,
       count(*) / (SELECT count(*) FROM txn_raw) AS share_estimate
FROM txn_raw WHERE receiving_address IS NOT NULL
GROUP BY receiving_address
HAVING count(*) >= {share} * (SELECT count(*) FROM txn_raw)
"""


APPROX_HEAVY_RECEIVERS_SQL = approx_heavy_receivers_sql()


def sampled_conformity_estimate(
    raw: DataFrame, fraction: float = 0.01, seed: int = 7
) -> DataFrame:
    """Raw overall conformity estimated from a Bernoulli sample of records.

    Each record enters the sample independently with probability ``fraction``;
    an empty sample is drawn again with the next seed, and only an empty table is
    an error. The estimate is within
    3 standard errors, 100 * 3 * sqrt(p (1 - p) / n), of the exact figure with
    probability about 99.7 percent. The sample is aggregated where it lies;
    only its two counts reach the driver.
    """
    problem = any_flag_raw()
    if fraction <= 0 or raw.isEmpty():
        raise ValueError("there is no record to sample")
    for attempt in count():
        sample = raw.sample(withReplacement=False, fraction=fraction, seed=seed + attempt)
        stats = sample.agg(
            F.count(F.lit(1)).alias("sample_rows"),
            F.count_if(problem).alias("problem_rows"),
        )
        row = stats.first()
        if row["sample_rows"] > 0:
            break
    n = F.lit(row["sample_rows"]).cast("bigint")
    p = F.lit(row["problem_rows"] / row["sample_rows"])
    return raw.sparkSession.range(1).select(
        n.alias("sample_rows"),
        round_half_up((F.lit(1.0) - p) * F.lit(100.0), 2).alias("conformity_estimate"),
    )


def any_flag_raw():
    """Any quality flag true on raw text (exact sentinels); NULL text is not an error."""
    fa, fr, fg = raw_flag_expressions()
    return F.coalesce(fa, F.lit(False)) | F.coalesce(fr, F.lit(False)) | F.coalesce(fg, F.lit(False))
