"""Data-quality measures: error counts, conformity, band and gate.

All measures of one table come from one global aggregate (a single scan,
partial aggregation in every task, a one-row final merge).
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.predicates import round_half_up, unix_day
from ledgerlake.schema import FLAGS, REGION_SENTINEL, AMOUNT_SENTINEL, RISK_SENTINEL

# Overall conformity, in percent, that a Silver table needs to be published.
MIN_CONFORMITY = 95.0
# Below this the band is critical; between it and MIN_CONFORMITY it is a warning.
WARNING_CONFORMITY = 90.0

_ERROR_NAMES = ("errors_amount", "errors_risk_score", "errors_region")
_CONFORMITY_NAMES = ("conformity_amount", "conformity_risk_score", "conformity_region")


def conformity(errors: Column, rows: Column) -> Column:
    """round((1 - errors / rows) * 100, 2), halves away from zero; NULL when rows is 0."""
    return round_half_up((F.lit(1) - F.try_divide(errors, rows)) * F.lit(100), 2)


def band(conformity_overall: Column, ok: float = MIN_CONFORMITY, warning: float = WARNING_CONFORMITY) -> Column:
    """'ok', 'warning' or 'critical'; NULL conformity is critical."""
    return (
        F.when(conformity_overall >= F.lit(ok), F.lit("ok"))
        .when(conformity_overall >= F.lit(warning), F.lit("warning"))
        .otherwise(F.lit("critical"))
    )


def any_flag(flags: Sequence[str] = FLAGS) -> Column:
    """At least one flag is true; NULL flags are not errors."""
    return reduce(operator.or_, [F.coalesce(F.col(f), F.lit(False)) for f in flags])


def error_aggregates(flags: Sequence[str] = FLAGS) -> list[Column]:
    """Row count, true values per flag and problem rows (any flag true, once)."""
    return [
        F.count(F.lit(1)).alias("clean_rows"),
        *[F.count_if(F.col(f)).alias(n) for f, n in zip(flags, _ERROR_NAMES)],
        F.count_if(any_flag(flags)).alias("problem_rows"),
    ]


def quality_report(silver: DataFrame, raw_rows: int | None = None) -> DataFrame:
    """Measure a Silver table (one row).

    ``raw_rows`` is the record count before de-duplication; by default the
    Silver row count, so no duplicates are reported. Laws: the largest error
    count <= problem_rows <= the sum of error counts, and duplicates never
    lower conformity (the denominator is Silver rows).
    """
    m = silver.agg(*error_aggregates())
    raw = F.col("clean_rows") if raw_rows is None else F.lit(int(raw_rows)).cast("bigint")
    return m.select(
        raw.alias("raw_rows"),
        F.col("clean_rows"),
        (raw - F.col("clean_rows")).alias("duplicates_removed"),
        *[F.col(n) for n in _ERROR_NAMES],
        F.col("problem_rows"),
        *[conformity(F.col(e), F.col("clean_rows")).alias(c) for e, c in zip(_ERROR_NAMES, _CONFORMITY_NAMES)],
        conformity(F.col("problem_rows"), F.col("clean_rows")).alias("conformity_overall"),
    ).withColumn("band", band(F.col("conformity_overall")))


QUALITY_REPORT_SQL = """
WITH m AS (
  SELECT count(*)::BIGINT AS clean_rows,
         coalesce(count_if(dq_flag_amount), 0)::BIGINT AS errors_amount,
         coalesce(count_if(dq_flag_risk_score), 0)::BIGINT AS errors_risk_score,
         coalesce(count_if(dq_flag_region), 0)::BIGINT AS errors_region,
         coalesce(count_if(coalesce(dq_flag_amount, false) OR coalesce(dq_flag_risk_score, false)
                  OR coalesce(dq_flag_region, false)), 0)::BIGINT AS problem_rows
  FROM silver_txn),
c AS (
  SELECT clean_rows AS raw_rows, clean_rows, 0::BIGINT AS duplicates_removed,
         errors_amount, errors_risk_score, errors_region, problem_rows,
         round(CAST((1 - errors_amount / nullif(clean_rows, 0)) * 100 AS DECIMAL(38, 12)), 2)::DOUBLE
           AS conformity_amount,
         round(CAST((1 - errors_risk_score / nullif(clean_rows, 0)) * 100 AS DECIMAL(38, 12)), 2)::DOUBLE
           AS conformity_risk_score,
         round(CAST((1 - errors_region / nullif(clean_rows, 0)) * 100 AS DECIMAL(38, 12)), 2)::DOUBLE
           AS conformity_region,
         round(CAST((1 - problem_rows / nullif(clean_rows, 0)) * 100 AS DECIMAL(38, 12)), 2)::DOUBLE
           AS conformity_overall
  FROM m)
SELECT *, CASE WHEN conformity_overall >= 95 THEN 'ok' WHEN conformity_overall >= 90 THEN 'warning'
               ELSE 'critical' END AS band
FROM c
"""


def with_gate(report: DataFrame, threshold: float = MIN_CONFORMITY) -> DataFrame:
    """Add ``passed``: the rounded overall conformity is at least ``threshold``; NULL fails."""
    return report.withColumn(
        "passed", F.coalesce(F.col("conformity_overall") >= F.lit(threshold), F.lit(False))
    )


def daily_conformity(silver: DataFrame) -> DataFrame:
    """Quality trend by UTC event day; NULL timestamps form one group with NULL day."""
    return (
        silver.groupBy(unix_day("timestamp").alias("day"))
        .agg(*error_aggregates())
        .select(
            "day",
            F.col("clean_rows").alias("rows"),
            *_ERROR_NAMES,
            "problem_rows",
            conformity(F.col("problem_rows"), F.col("clean_rows")).alias("conformity_overall"),
        )
    )


DAILY_CONFORMITY_SQL = """
SELECT CAST(timezone('UTC', timestamp) AS DATE) AS day, count(*)::BIGINT AS rows,
       coalesce(count_if(dq_flag_amount), 0)::BIGINT AS errors_amount,
       coalesce(count_if(dq_flag_risk_score), 0)::BIGINT AS errors_risk_score,
       coalesce(count_if(dq_flag_region), 0)::BIGINT AS errors_region,
       coalesce(count_if(coalesce(dq_flag_amount, false) OR coalesce(dq_flag_risk_score, false)
                OR coalesce(dq_flag_region, false)), 0)::BIGINT AS problem_rows,
       round(CAST((1 - coalesce(count_if(coalesce(dq_flag_amount, false) OR coalesce(dq_flag_risk_score, false)
                OR coalesce(dq_flag_region, false)), 0) / count(*)) * 100 AS DECIMAL(38, 12)), 2)::DOUBLE
         AS conformity_overall
FROM silver_txn
GROUP BY 1
"""


def raw_flag_expressions() -> list[Column]:
    """The three quality flags evaluated on raw text (exact sentinels)."""
    return [
        F.col("amount") == F.lit(AMOUNT_SENTINEL),
        F.col("risk_score") == F.lit(RISK_SENTINEL),
        F.col("location_region") == F.lit(REGION_SENTINEL),
    ]


def quality_by_source_file(raw: DataFrame) -> DataFrame:
    """Quality counts and conformity of raw records per landing object."""
    fa, fr, fg = raw_flag_expressions()
    problem = F.coalesce(fa, F.lit(False)) | F.coalesce(fr, F.lit(False)) | F.coalesce(fg, F.lit(False))
    return (
        raw.groupBy("source_file")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(fa).alias("errors_amount"),
            F.count_if(fr).alias("errors_risk_score"),
            F.count_if(fg).alias("errors_region"),
            F.count_if(problem).alias("problem_rows"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .select(
            "source_file",
            "records",
            *_ERROR_NAMES,
            "problem_rows",
            conformity(F.col("problem_rows"), F.col("records")).alias("conformity_overall"),
            "first_received",
            "last_received",
        )
    )


QUALITY_BY_SOURCE_FILE_SQL = """
SELECT source_file, count(*)::BIGINT AS records,
       coalesce(count_if(amount = 'none'), 0)::BIGINT AS errors_amount,
       coalesce(count_if(risk_score = 'none'), 0)::BIGINT AS errors_risk_score,
       coalesce(count_if(location_region = '0'), 0)::BIGINT AS errors_region,
       coalesce(count_if(coalesce(amount = 'none', false) OR coalesce(risk_score = 'none', false)
                OR coalesce(location_region = '0', false)), 0)::BIGINT AS problem_rows,
       round(CAST((1 - coalesce(count_if(coalesce(amount = 'none', false) OR coalesce(risk_score = 'none', false)
                OR coalesce(location_region = '0', false)), 0) / count(*)) * 100 AS DECIMAL(38, 12)), 2)::DOUBLE
         AS conformity_overall,
       timezone('UTC', min(received_at)) AS first_received,
       timezone('UTC', max(received_at)) AS last_received
FROM txn_raw
GROUP BY source_file
"""


def flag_combinations(silver: DataFrame) -> DataFrame:
    """Silver rows per combination of the three flags (true, false or NULL each), with their share.

    Shows how rule violations overlap: problem rows are the rows of every
    combination with at least one true flag.
    """
    total = silver.count()
    cells = silver.groupBy(*FLAGS).agg(F.count(F.lit(1)).alias("rows"))
    share = round_half_up(F.col("rows") / F.lit(float(total) if total else None), 6)
    return cells.withColumn("share", share).withColumn("problem", any_flag())


FLAG_COMBINATIONS_SQL = """
SELECT dq_flag_amount, dq_flag_risk_score, dq_flag_region, count(*)::BIGINT AS rows,
       round(CAST(count(*) / (SELECT count(*) FROM silver_txn) AS DECIMAL(38, 12)), 6)::DOUBLE AS share,
       coalesce(dq_flag_amount, false) OR coalesce(dq_flag_risk_score, false)
         OR coalesce(dq_flag_region, false) AS problem
FROM silver_txn GROUP BY 1, 2, 3
"""
