"""Imputation of missing severity labels in damage reports."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratemart.feeds import SEVERITIES
from ratemart.operators.columns import normalize_nulls
from ratemart.session import materialize

_CATEGORIES = ("bagged", "product_type", "repacked")
_FEATURE_COLUMNS = (*(f"{name}_value" for name in _CATEGORIES), "weighed", "log_weight")
_WEIGHT_STEPS_PER_DOUBLING = 4


def impute_severity(raw_damage: DataFrame, cutoff: date) -> DataFrame:
    """Train on labelled reports loaded before `cutoff` and predict severity for all other reports.

    `row_role` is `test` for labelled reports, which can be used to evaluate the model, and `impute` for the rest.
    `confidence` is the probability of the `predicted` label.

    The model is a multinomial logistic regression on bagging, product type, repacking and weight. Reports
    are first counted per distinct feature combination, so training and scoring run on a few thousand weighted rows
    and the reports themselves are scanned only twice.
    """
    label = F.array_position(F.lit(list(SEVERITIES)), F.col("severity")) - 1
    is_labelled = F.coalesce(label >= 0, F.lit(False))
    training_label = F.when(
        is_labelled & (F.col("loaded_at").cast("date") < cutoff), label
    )
    reports = normalize_nulls(raw_damage).withColumns(
        {**_build_features(), "label": training_label}
    )

    feature_counts = materialize(reports.groupBy(*_FEATURE_COLUMNS, "label").count())
    model = _fit(feature_counts.filter(F.col("label").isNotNull()))
    predictions = model.transform(
        _with_interactions(feature_counts.filter(F.col("label").isNull()))
    ).select(
        *_FEATURE_COLUMNS,
        F.lit(list(SEVERITIES))[F.col("prediction").cast("int")].alias("predicted"),
        F.array_max(vector_to_array(F.col("probability"))).alias("confidence"),
    )
    return (
        reports.filter(F.col("label").isNull())
        .join(predictions, list(_FEATURE_COLUMNS), "left")
        .withColumn("row_role", F.when(is_labelled, "test").otherwise("impute"))
        .select(
            "waybill_no",
            *_CATEGORIES,
            "weight_kg",
            "severity",
            "row_role",
            "predicted",
            "confidence",
        )
    )


def _build_features() -> dict[str, Column]:
    """Build non-null feature expressions, mapping all forms of missing data to a single value per feature."""

    def normalize_category(name: str) -> Column:
        text = F.lower(F.btrim(name, F.lit(" \N{IDEOGRAPHIC SPACE}")))
        return F.when(text != "nan", text).otherwise("")

    has_valid_weight = F.coalesce(
        (F.col("weight_kg") > 0) & (F.col("weight_kg") < float("inf")), F.lit(False)
    )
    weight_bucket = F.floor(F.log2("weight_kg") * _WEIGHT_STEPS_PER_DOUBLING)
    log_weight = F.when(
        has_valid_weight, weight_bucket / _WEIGHT_STEPS_PER_DOUBLING
    ).otherwise(0.0)
    return dict(
        zip(
            _FEATURE_COLUMNS,
            [*map(normalize_category, _CATEGORIES), has_valid_weight, log_weight],
        )
    )


def _with_interactions(df: DataFrame) -> DataFrame:
    """Add an interaction between product type and weight bucket, since the effect of weight varies by product."""
    weight_bucket = F.when(F.col("weighed"), F.floor("log_weight"))
    return df.withColumn(
        "product_weight", F.concat_ws("|", "product_type_value", weight_bucket)
    )


def _fit(labelled: DataFrame) -> PipelineModel:
    # Add one featureless row per label so every class is represented, even with little or no training data.
    pseudo_counts = labelled.sparkSession.range(
        len(SEVERITIES), numPartitions=1
    ).select(F.col("id").alias("label"), F.lit(1).alias("count"))
    hasher = FeatureHasher(
        inputCols=[*_FEATURE_COLUMNS, "product_weight"],
        outputCol="features",
        numFeatures=2**12,
    )
    classifier = LogisticRegression(
        family="multinomial", weightCol="count", regParam=1e-3, maxIter=30
    )
    training = _with_interactions(labelled).unionByName(
        pseudo_counts, allowMissingColumns=True
    )
    return Pipeline(stages=[hasher, classifier]).fit(training)
