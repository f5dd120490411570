"""How values are distributed: alert thresholds over risk scores, and drift between loads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.predicates import is_false, is_fraud
from ledgerlake.operators.running import add_running, in_parts
from ledgerlake.schema import FLAG_RISK, KNOWN_CATEGORIES

TEXT_COLUMNS = ("transaction_type", "location_region", "purchase_pattern", "age_group", "anomaly")
NUMBER_COLUMNS = ("amount", "ip_prefix", "login_frequency", "session_duration", "risk_score")


def risk_threshold_curve(silver: DataFrame) -> DataFrame:
    """For every risk score as alert threshold: alerts raised, fraud caught, false alarms.

    Covers rows with a valid risk score and a known transaction type. A share
    whose denominator is zero is NULL.
    """
    usable = is_false(FLAG_RISK) & F.col("risk_score").isNotNull() & ~F.isnan("risk_score")
    scores = (
        silver.where(usable & F.col("transaction_type").isin(*KNOWN_CATEGORIES["transaction_type"]))
        .groupBy(F.lit(0).alias("input"), F.col("risk_score").alias("threshold"))
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(is_fraud()).alias("fraud"))
    )
    parts = in_parts(scores, ["input"], "threshold")
    total = parts.agg(F.sum("n").alias("n"), F.sum("fraud").alias("fraud")).first()
    fraud, others = total["fraud"] or 0, (total["n"] or 0) - (total["fraud"] or 0)
    above = {"n_above": ("sum", F.col("n")), "fraud_above": ("sum", F.col("fraud"))}
    curve = add_running(parts, ["input"], "threshold", above, descending=True).select(
        "threshold",
        (F.col("n") + F.coalesce("n_above", F.lit(0))).alias("alerts"),
        (F.col("fraud") + F.coalesce("fraud_above", F.lit(0))).alias("fraud_alerts"),
    )
    return curve.select(
        "*",
        (F.col("fraud_alerts") / F.col("alerts")).alias("fraud_share"),
        F.try_divide("fraud_alerts", F.lit(fraud)).alias("recall"),
        F.try_divide(F.col("alerts") - F.col("fraud_alerts"), F.lit(others)).alias("false_alarm_rate"),
    )


RISK_THRESHOLD_CURVE_SQL = """
WITH scored AS (
  SELECT risk_score AS threshold, transaction_type IN ('scam', 'phishing') AS fraud FROM silver_txn
  WHERE dq_flag_risk_score = false AND NOT isnan(risk_score)
    AND transaction_type IN ('sale', 'purchase', 'transfer', 'scam', 'phishing')),
curve AS (
  SELECT DISTINCT threshold, count(*) OVER w AS alerts, count(CASE WHEN fraud THEN 1 END) OVER w AS fraud_alerts
  FROM scored WINDOW w AS (ORDER BY threshold DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT threshold, alerts, fraud_alerts, fraud_alerts / alerts AS fraud_share,
       fraud_alerts / nullif((SELECT count_if(fraud) FROM scored), 0) AS recall,
       (alerts - fraud_alerts) / nullif((SELECT count_if(NOT fraud) FROM scored), 0) AS false_alarm_rate
FROM curve
"""


def _present(column: str) -> Column:
    known = F.col(column).isNotNull()
    return known & ~F.isnan(F.col(column).cast("double")) if column in NUMBER_COLUMNS else known


def _values(df: DataFrame, is_new: bool) -> DataFrame:
    """The present values of the compared columns, one row each."""
    cells = [
        F.when(_present(c), F.struct(
            F.lit(c).alias("column_name"),
            (F.col(c) if c in TEXT_COLUMNS else F.lit(None).cast("string")).alias("text"),
            (F.col(c).cast("double") if c in NUMBER_COLUMNS else F.lit(None).cast("double")).alias("number"),
        ))
        for c in (*TEXT_COLUMNS, *NUMBER_COLUMNS)
    ]
    return df.select(F.inline(F.array_compact(F.array(*cells)))).withColumn("is_new", F.lit(is_new))


def load_drift_report(silver: DataFrame, incoming: DataFrame) -> DataFrame:
    """Per column, how far the incoming records' values are from the Silver load so far.

    Shares of missing values (NULL or NaN) in both tables, and a distance from 0
    (same distribution) to 1 over the present ones: total variation for text,
    the largest gap between the cumulative shares for numbers. Distances are
    taken from whole counts, so they do not depend on the order of rows.
    """
    columns = (*TEXT_COLUMNS, *NUMBER_COLUMNS)
    sizes = [
        df.agg(F.count(F.lit(1)).alias("rows"), *[F.count_if(_present(c)).alias(c) for c in columns]).first()
        for df in (silver, incoming)
    ]
    missing = [[(size["rows"] - size[c]) / size["rows"] if size["rows"] else None for c in columns] for size in sizes]
    report = silver.sparkSession.createDataFrame(
        [(c, old, new, *(size[c] for size in sizes)) for c, old, new in zip(columns, *missing)],
        "column_name string, silver_missing double, new_missing double, n_old bigint, n_new bigint",
    )
    counts = (
        _values(silver, False)
        .unionByName(_values(incoming, True))
        .groupBy("column_name", "text", "number")
        .agg(F.count_if(~F.col("is_new")).alias("old"), F.count_if("is_new").alias("new"))
    )
    exact = lambda c: F.col(c).cast("decimal(18,0)")
    gap = F.abs(exact("old") * exact("n_new") - exact("new") * exact("n_old"))
    sized = F.broadcast(report.select("column_name", "n_old", "n_new"))

    texts = counts.where("text is not null").join(sized, "column_name").groupBy("column_name")
    numbers = add_running(
        in_parts(counts.where("number is not null").drop("text"), ["column_name"], "number"),
        ["column_name"],
        "number",
        {"old_below": ("sum", F.col("old")), "new_below": ("sum", F.col("new"))},
    ).select(
        "column_name",
        *[(F.col(c) + F.coalesce(f"{c}_below", F.lit(0))).alias(c) for c in ("old", "new")],
    ).join(sized, "column_name").groupBy("column_name")
    gaps = texts.agg((F.sum(gap).cast("double") / 2).alias("gap")).unionByName(
        numbers.agg(F.max(gap).cast("double").alias("gap"))
    )
    distance = F.try_divide(F.col("gap"), (exact("n_old") * exact("n_new")).cast("double"))
    return report.join(gaps, "column_name", "left").select(
        "column_name", "silver_missing", "new_missing", distance.alias("distance")
    )


def _load_drift_sql() -> str:
    from ledgerlake.operators.flagging import FLAGGED_SELECT_SQL

    def one(column: str) -> str:
        text = column in TEXT_COLUMNS
        present = f"{column} IS NOT NULL" if text else f"({column} IS NOT NULL AND NOT isnan({column}::DOUBLE))"
        count = lambda table: f"(SELECT nullif(count_if({present}), 0) FROM {table})"
        shares = (
            f"SELECT {column} AS v, sum(o) / {count('silver_txn')} AS a, sum(1 - o) / {count('incoming')} AS b "
            f"FROM (SELECT {column}, 1 AS o FROM silver_txn UNION ALL SELECT {column}, 0 FROM incoming) AS u "
            f"WHERE {present} GROUP BY 1"
        )
        distance = (
            f"SELECT sum(abs(a - b)) / 2 FROM ({shares}) AS s"
            if text
            else f"SELECT max(abs(d)) FROM (SELECT sum(a - b) OVER (ORDER BY v) AS d FROM ({shares}) AS s) AS t"
        )
        gone = lambda table: f"(SELECT count_if(NOT {present}) / nullif(count(*), 0) FROM {table})"
        return (
            f"SELECT '{column}' AS column_name, {gone('silver_txn')} AS silver_missing, "
            f"{gone('incoming')} AS new_missing, ({distance}) AS distance"
        )

    return f"WITH incoming AS ({FLAGGED_SELECT_SQL})\n" + "\nUNION ALL\n".join(map(one, (*TEXT_COLUMNS, *NUMBER_COLUMNS)))


LOAD_DRIFT_REPORT_SQL = _load_drift_sql()
