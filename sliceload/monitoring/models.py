"""Train models on past runs to predict slice duration and failure probability.

Both models are linear in features that are known before a slice starts. Database links are one-hot
encoded, and links not seen in training are scored like an average link. A model is saved as a
human-readable table of feature names and weights.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    count,
    exp,
    expr,
    lit,
    log,
    percentile_approx,
)

from sliceload.functions.names import STANDARD_PARTITIONS
from sliceload.monitoring.runs import SLICE_KEY, normalize_run_names
from sliceload.monitoring.timings import get_successful_attempts
from sliceload.operators.ordered import prepare_ordered_rows, running_sum
from sliceload.operators.skew import salted_join
from sliceload.storage import materialize, create_small_dataframe

_FEATURES = {
    "log_blocks": "ln(greatest(planned_blocks, 1))",
    "exchange": "use_exchange IS TRUE",
    "filtered": "(trim(filter_text) <> '') IS TRUE",
    "text_in_filter": "contains(filter_text, chr(39)) IS TRUE",
    "beyond_partitions": f"part_num > {STANDARD_PARTITIONS}",
    "morning": "hour(started_at) BETWEEN 7 AND 11",
    "afternoon": "hour(started_at) BETWEEN 12 AND 17",
    "evening": "hour(started_at) >= 18",
}
_LINK_FEATURE_PREFIX = "link:"
_INTERCEPT = "intercept"

# Round weights because floating-point sums across partitions vary slightly between runs.
_WEIGHT_DECIMALS = 4

# Clip scores so that exp(score) stays positive and finite.
_MAX_SCORE = 30


@dataclass(frozen=True)
class LinearModel:
    """A linear model whose ``weights`` DataFrame holds one ``weight`` per ``feature``."""

    weights: DataFrame

    @classmethod
    def of(cls, spark: SparkSession, weights: Mapping[str, float]) -> LinearModel:
        rows = [{"feature": name, "weight": weight} for name, weight in weights.items()]
        return cls(create_small_dataframe(spark, rows, "feature string, weight double"))

    def save(self, path: str) -> None:
        self.weights.coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearModel:
        return cls(spark.read.parquet(path))

    def with_seconds(self, features: DataFrame) -> DataFrame:
        """Add a duration model's ``predicted_seconds`` to the output of ``build_slice_features``."""
        return (
            self._scored(features)
            .withColumn("predicted_seconds", exp("score"))
            .drop("score")
        )

    def with_risk(self, features: DataFrame) -> DataFrame:
        """Add a failure model's ``risk`` to the output of ``build_slice_features``."""
        risk = expr("1 / (1 + exp(-score))")
        return self._scored(features).withColumn("risk", risk).drop("score")

    def _scored(self, features: DataFrame) -> DataFrame:
        """Add a clipped ``score``, inlining the few dense weights and joining the link weights."""
        is_link_feature = col("feature").startswith(_LINK_FEATURE_PREFIX)
        dense_weights = sorted(self.weights.where(~is_link_feature).collect())
        terms = [
            f"{weight!r}D * {_feature_sql(name)}" for name, weight in dense_weights
        ]
        link_weights = self.weights.where(is_link_feature).selectExpr(
            f"substr(feature, {len(_LINK_FEATURE_PREFIX) + 1}) AS db_link",
            "weight AS score",
        )
        score_sql = " + ".join([*terms, "coalesce(score, 0)"])
        clipped_score = expr(
            f"greatest(least({score_sql}, {_MAX_SCORE}), -{_MAX_SCORE})"
        )
        return salted_join(features, link_weights, ["db_link"], "left").withColumn(
            "score", clipped_score
        )


def _feature_sql(name: str) -> str:
    return "1D" if name == _INTERCEPT else f"DOUBLE({_FEATURES[name]})"


def build_slice_features(slices: DataFrame, runs: DataFrame) -> DataFrame:
    """Inner join slices to their runs, keeping the attributes known before a slice starts."""
    run_columns = ["run_id", "started_at", "db_link", "use_exchange", "filter_text"]
    slice_sizes = slices.select(*SLICE_KEY, "planned_blocks")
    return salted_join(
        slice_sizes, normalize_run_names(runs).select(*run_columns), ["run_id"]
    )


def with_duration_labels(features: DataFrame, events: DataFrame) -> DataFrame:
    """Return one row per successful attempt with a positive duration, labeled with ln(seconds)."""
    attempts = get_successful_attempts(events).where("micros > 0")
    labels = materialize(attempts.selectExpr(*SLICE_KEY, "ln(seconds) AS label"))
    return salted_join(labels, features, SLICE_KEY)


def with_failure_labels(features: DataFrame, events: DataFrame) -> DataFrame:
    """Add a ``label`` of 1 to slices that ever logged an error, and 0 to all others."""
    failed_slices = (
        events.where("status = 'ERROR'")
        .selectExpr(*SLICE_KEY, "1D AS label")
        .distinct()
    )
    return features.join(failed_slices, list(SLICE_KEY), "left").fillna(0, ["label"])


def fit_duration_model(train_df: DataFrame) -> LinearModel:
    """Fit a linear regression on log duration, so that feature effects are multiplicative."""
    n, min_label, max_label = train_df.selectExpr(
        "count(*)", "min(label)", "max(label)"
    ).first()
    if min_label == max_label:
        return LinearModel.of(train_df.sparkSession, {_INTERCEPT: min_label or 0.0})
    return _fit_linear_model(
        LinearRegression(solver="normal", regParam=1 / n, standardization=False),
        train_df,
    )


def fit_failure_model(train_df: DataFrame) -> LinearModel:
    """Fit a logistic regression, or use the smoothed failure rate if there is only one class."""
    n, n_failures = train_df.selectExpr("count(*)", "count_if(label = 1)").first()
    if n_failures in (0, n):
        log_odds = math.log((n_failures + 1) / (n - n_failures + 1))
        return LinearModel.of(train_df.sparkSession, {_INTERCEPT: log_odds})
    return _fit_linear_model(
        LogisticRegression(regParam=1 / n, standardization=False), train_df
    )


def _fit_linear_model(
    estimator: LinearRegression | LogisticRegression, train_df: DataFrame
) -> LinearModel:
    dense_features = array_to_vector(
        expr(f"array({', '.join(map(_feature_sql, _FEATURES))})")
    )
    # The prefix prevents an empty link name from becoming an empty feature name, which Spark rejects.
    link_feature = concat(lit(_LINK_FEATURE_PREFIX), "db_link")
    stages = [
        StringIndexer(inputCol="link", outputCol="link_no", handleInvalid="keep"),
        OneHotEncoder(inputCol="link_no", outputCol="links"),
        VectorAssembler(inputCols=["plain", "links"], outputCol="features"),
        estimator,
    ]
    examples = train_df.select(
        "label", dense_features.alias("plain"), link_feature.alias("link")
    )
    indexer, *_, model = Pipeline(stages=stages).fit(examples).stages
    feature_names = [_INTERCEPT, *_FEATURES, *indexer.labels]
    weights = (
        round(float(w), _WEIGHT_DECIMALS)
        for w in (model.intercept, *model.coefficients)
    )
    return LinearModel.of(
        train_df.sparkSession, dict(zip(feature_names, weights, strict=True))
    )


def evaluate_duration_model(
    model: LinearModel, train_df: DataFrame, test_df: DataFrame
) -> DataFrame:
    """Return one row with the mean absolute log error of the model and a training-median baseline."""
    (median,) = train_df.select(percentile_approx("label", 0.5)).first()
    label = col("label")
    return model.with_seconds(test_df).agg(
        count("*").alias("n_attempts"),
        avg(F.abs(log("predicted_seconds") - label)).alias("model_error"),
        avg(F.abs(lit(median).cast("double") - label)).alias("baseline_error"),
    )


def evaluate_failure_model(model: LinearModel, test_df: DataFrame) -> DataFrame:
    """Return one row with the class counts and the ROC ``auc``, counting tied scores as half."""
    counts_by_risk = materialize(
        model.with_risk(test_df)
        .groupBy("risk")
        .agg(F.sum("label").alias("failed"), expr("sum(1 - label) AS sound"))
    )
    return (
        prepare_ordered_rows(counts_by_risk, ["risk"])
        .add(sound_so_far=running_sum("sound"))
        .rows.selectExpr(
            "BIGINT(coalesce(sum(failed), 0)) AS n_failed",
            "BIGINT(coalesce(sum(sound), 0)) AS n_sound",
            "try_divide(sum(failed * (sound_so_far - sound / 2)), sum(failed) * sum(sound)) AS auc",
        )
    )
