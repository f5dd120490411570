"""Learned scores over Silver: fraud probability, anomaly label and amount outliers.

The classifiers are Spark ML pipelines (feature assembly, one-hot encoding,
logistic regression), so training is a distributed optimisation over all
labelled rows and scoring is a per-row map with no shuffle. NULLs are
handled, not dropped: numeric NULLs become 0 with a missing-value indicator,
and categories have one slot per known value, one for any other text and one
for NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.schema import FRAUD_TYPES, KNOWN_CATEGORIES

KEY_COLUMNS = ("timestamp", "sending_address", "receiving_address")
KNOWN_TYPES = KNOWN_CATEGORIES["transaction_type"]

NUMERIC_FEATURES = ("amount", "risk_score", "login_frequency", "session_duration", "ip_prefix")
CATEGORICAL_FEATURES = ("location_region", "purchase_pattern", "age_group", "anomaly")


def _numeric_features(df: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, list[str]]:
    out = []
    for c in columns:
        value = F.col(c).cast("double")
        usable = value.isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
        # Amounts span orders of magnitude; a signed log keeps them on one scale.
        scaled = F.signum(value) * F.log1p(F.abs(value)) if c == "amount" else value
        df = df.withColumn(f"f_{c}", F.when(usable, scaled).otherwise(F.lit(0.0)))
        df = df.withColumn(f"f_{c}_missing", F.when(usable, F.lit(0.0)).otherwise(F.lit(1.0)))
        out += [f"f_{c}", f"f_{c}_missing"]
    return df, out


def _hour_feature(df: DataFrame) -> tuple[DataFrame, list[str]]:
    hour = F.floor(F.pmod(F.unix_seconds("timestamp"), F.lit(86400)) / F.lit(3600))
    df = df.withColumn("f_hour", F.coalesce(hour.cast("string"), F.lit("none")))
    return df, ["f_hour"]


def _feature_pipeline(categorical: Sequence[str], numeric: Sequence[str], model) -> Pipeline:
    indexed = [f"{c}_idx" for c in categorical]
    encoded = [f"{c}_vec" for c in categorical]
    stages = [
        StringIndexer(inputCols=list(categorical), outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        VectorAssembler(inputCols=[*encoded, *numeric], outputCol="features"),
    ]
    return Pipeline(stages=[*stages, model])


def _prepare(silver: DataFrame, categorical: Sequence[str], numeric: Sequence[str]) -> tuple[DataFrame, list[str], list[str]]:
    df = silver
    for c in categorical:
        # Unknown texts share one slot, so the model's size does not grow with the data.
        known = F.when(F.col(c).isin(*KNOWN_CATEGORIES[c]), F.col(c)).when(F.col(c).isNotNull(), F.lit("<other>"))
        df = df.withColumn(f"c_{c}", F.coalesce(known, F.lit("<null>")))
    df, num_cols = _numeric_features(df, numeric)
    df, hour_cols = _hour_feature(df)
    return df, [f"c_{c}" for c in categorical] + hour_cols, num_cols


def _fraud_rows(silver: DataFrame) -> tuple[DataFrame, list[str], list[str]]:
    labelled = silver.where(F.col("transaction_type").isin(*KNOWN_TYPES)).withColumn(
        "label", F.col("transaction_type").isin(*FRAUD_TYPES).cast("double")
    )
    return _prepare(labelled, CATEGORICAL_FEATURES, NUMERIC_FEATURES)


def fit_fraud_classifier(silver: DataFrame) -> PipelineModel:
    """Train the fraud model on every labelled row of ``silver``."""
    df, cats, nums = _fraud_rows(silver)
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.001)
    return _feature_pipeline(cats, nums, model).fit(df)


def score_fraud(model: PipelineModel, silver: DataFrame) -> DataFrame:
    """Key and fraud score in [0, 1] of every labelled row of ``silver``."""
    df, _, _ = _fraud_rows(silver)
    return model.transform(df).select(*KEY_COLUMNS, vector_to_array("probability")[1].alias("fraud_score"))


def fraud_classifier(silver: DataFrame) -> DataFrame:
    """Fraud score in [0, 1] for every row typed exactly sale, purchase, transfer, scam or phishing.

    Label 1 for scam or phishing. Features: every column but the type (and
    the addresses): amount, risk score, logins, session length, IP prefix,
    hour of day, region, pattern, age group and anomaly label. A logistic
    regression is trained on all labelled rows and scores them all.
    """
    return score_fraud(fit_fraud_classifier(silver), silver)


def learn_fraud_alerts(silver: DataFrame, model_path: str, false_alarms: float = 0.05) -> None:
    """Learn fraud from Silver and save the model with its alert limit in the new folder ``model_path``.

    A fifth of the transactions, chosen by their key, is not learned from. The limit is
    the score that a share of ``false_alarms`` of the non-fraud rows among them reaches.
    An existing folder is an error; nothing is replaced.
    """
    rows, cats, nums = _fraud_rows(silver)
    held_out = F.pmod(F.xxhash64(*KEY_COLUMNS), F.lit(5)) == 0
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.001)
    fitted = _feature_pipeline(cats, nums, model).fit(rows.where(~held_out))
    unseen = fitted.transform(rows.where(held_out & (F.col("label") == 0)))
    score = vector_to_array("probability")[1]
    fitted.save(f"{model_path}/model")
    unseen.agg(F.percentile_approx(score, 1 - false_alarms, 10_000).alias("alert_limit")).write.parquet(f"{model_path}/limit")


def alert_incoming_fraud(records: DataFrame, model_path: str) -> DataFrame:
    """Fraud score and alert of every record, from a model that :func:`learn_fraud_alerts` saved.

    Nothing is learned here: a score depends on the record's own values and the
    model alone. ``transaction_type`` is passed on, but neither score nor alert looks at it.
    """
    limit = records.sparkSession.read.parquet(f"{model_path}/limit").first().alert_limit
    rows, _, _ = _prepare(records, CATEGORICAL_FEATURES, NUMERIC_FEATURES)
    scored = PipelineModel.load(f"{model_path}/model").transform(rows)
    scored = scored.select(*KEY_COLUMNS, "transaction_type", vector_to_array("probability")[1].alias("fraud_score"))
    alert = F.coalesce(F.col("fraud_score") >= F.lit(limit).cast("double"), F.lit(False))
    return scored.withColumn("alert", alert)


def roc_auc(scored: DataFrame, score: str, label: str) -> float:
    """Area under the ROC curve of ``score`` against a 0/1 ``label`` (distributed)."""
    evaluator = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label, metricName="areaUnderROC")
    return evaluator.evaluate(scored.select(F.col(score).cast("double"), F.col(label).cast("double")))


def anomaly_label_classifier(silver: DataFrame, seed: int = 7, holdout: float = 0.2) -> DataFrame:
    """Predicted anomaly label for every row, labelled or not, from its other columns.

    A multinomial logistic regression on the transaction's amount, risk
    score, behaviour, type, region, pattern and age group, trained on a
    random ``1 - holdout`` share of the rows with a known label; every row is
    scored, and ``held_out`` marks the labelled rows the model never saw (for
    honest accuracy). Only labels that occur in training are predicted.
    Output: key, anomaly, predicted_anomaly, confidence, held_out.
    """
    labels = ("low_risk", "moderate_risk", "high_risk")
    categorical = ("transaction_type", "location_region", "purchase_pattern", "age_group")
    df, cats, nums = _prepare(silver, categorical, NUMERIC_FEATURES)
    known = F.coalesce(F.col("anomaly").isin(*labels), F.lit(False))
    df = df.withColumn("known", known).withColumn("held_out", F.col("known") & (F.rand(seed) < F.lit(holdout)))
    indexer = StringIndexer(inputCol="anomaly", outputCol="label", stringOrderType="alphabetAsc")
    training = df.where(F.col("known") & ~F.col("held_out"))
    index = indexer.fit(training)
    model = LogisticRegression(featuresCol="features", labelCol="label", family="multinomial", maxIter=100, regParam=0.001)
    fitted = _feature_pipeline(cats, nums, model).fit(index.transform(training))
    names = F.array(*[F.lit(x) for x in index.labels])
    scored = fitted.transform(df)
    return scored.select(
        *KEY_COLUMNS,
        "anomaly",
        names[F.col("prediction").cast("int")].alias("predicted_anomaly"),
        F.array_max(vector_to_array("probability")).alias("confidence"),
        "held_out",
    )


def holdout_accuracy(predictions: DataFrame) -> float:
    """Share of held-out rows whose predicted anomaly label is right."""
    held = predictions.where("held_out")
    return held.agg(F.avg((F.col("anomaly") == F.col("predicted_anomaly")).cast("double"))).first()[0]


def amount_outlier_scores(silver: DataFrame, threshold: float = 3.5, accuracy: int = 10_000) -> DataFrame:
    """How unusual each valid amount is for its sender and transaction type.

    Robust z-score: 0.6745 * (amount - median) / MAD, with the median and the
    median absolute deviation of the group's valid amounts (approximate
    quantiles with rank error 1/accuracy, merged across tasks). Groups are
    summarised first and joined back, so a busy sender is one row of the
    summary, not one task holding all its rows. A group without spread is
    measured by the median and deviation of its transaction type; if that has no
    spread either, the score is 0 at the median and infinite elsewhere. ``is_outlier``: |score| above ``threshold``.
    """
    from ledgerlake.functions.predicates import valid_amount

    valid = silver.where(valid_amount())
    group = ["sending_address", "transaction_type"]

    def attach(rows: DataFrame, summary: DataFrame) -> DataFrame:
        renamed = summary.select(*[F.col(c).alias(f"g_{c}") for c in group], *[c for c in summary.columns if c not in group])
        cond = [rows[c].eqNullSafe(renamed[f"g_{c}"]) for c in group]
        return rows.join(renamed, cond).drop(*[f"g_{c}" for c in group])

    medians = valid.groupBy(*group).agg(
        F.percentile_approx("amount", 0.5, accuracy).alias("median_amount"), F.count(F.lit(1)).alias("group_rows")
    )
    with_median = attach(valid, medians)
    mads = with_median.groupBy(*group).agg(
        F.percentile_approx(F.abs(F.col("amount") - F.col("median_amount")), 0.5, accuracy).alias("mad")
    )
    kind = F.col("transaction_type").alias("kind")
    by_type = valid.groupBy(kind).agg(F.percentile_approx("amount", 0.5, accuracy).alias("type_median"))
    same_type = F.col("transaction_type").eqNullSafe(F.col("kind"))
    off_type = valid.join(by_type, same_type).groupBy("kind", "type_median").agg(
        F.percentile_approx(F.abs(F.col("amount") - F.col("type_median")), 0.5, accuracy).alias("type_mad")
    )
    scored = attach(with_median, mads).join(off_type, same_type)
    off = F.col("amount") - F.col("type_median")
    z = (
        F.when(F.col("mad") > 0, F.lit(0.6745) * (F.col("amount") - F.col("median_amount")) / F.col("mad"))
        .when(F.col("type_mad") > 0, F.lit(0.6745) * off / F.col("type_mad"))
        .when(off == 0, F.lit(0.0))
        .otherwise(F.signum(off) * F.lit(float("inf")))
    )
    return scored.select(
        *KEY_COLUMNS,
        "transaction_type",
        "amount",
        "median_amount",
        "mad",
        "group_rows",
        z.alias("robust_z"),
        F.coalesce(F.abs(z) > F.lit(threshold), F.lit(False)).alias("is_outlier"),
    )
